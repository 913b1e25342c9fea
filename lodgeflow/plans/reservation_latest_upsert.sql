SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Booking_ID ORDER BY landed_at DESC) AS rn
  FROM customer_reservations)
WHERE rn = 1
