WITH versions AS (
  SELECT CAST(arrival_year AS INTEGER) AS arrival_year, CAST(arrival_month AS INTEGER) AS arrival_month, booking_status IS DISTINCT FROM 'Canceled' AS open,
         stays_in_weekend_nights, stays_in_week_nights, avg_price_per_room, landed_at,
         landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS late,
         row_number() OVER (PARTITION BY Booking_ID ORDER BY landed_at DESC) AS newest,
         row_number() OVER (PARTITION BY Booking_ID, landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' ORDER BY landed_at DESC) AS newest_of_part,
         bool_or(landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00') OVER (PARTITION BY Booking_ID) AS corrected
  FROM customer_reservations),
hotels AS (
  SELECT *, CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October',
                                'November', 'December'], arrival_month) AS INTEGER) AS month,
         landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS late
  FROM (SELECT DISTINCT * FROM hotel_booking)),
-- every booking of the table after the refresh, and (as 'gone') what corrections took from the table before it
entries AS (
  SELECT CAST(arrival_year AS INTEGER) AS arrival_year, month AS arrival_month, late AS changed, false AS gone, booking_status = '0' AS open,
         stays_in_weekend_nights, stays_in_week_nights, avg_price_per_room FROM hotels
  UNION ALL
  SELECT arrival_year, arrival_month, late, false, open, stays_in_weekend_nights, stays_in_week_nights, avg_price_per_room FROM versions WHERE newest = 1
  UNION ALL
  SELECT arrival_year, arrival_month, true, true, open, stays_in_weekend_nights, stays_in_week_nights, avg_price_per_room
  FROM versions WHERE NOT late AND newest_of_part = 1 AND corrected),
priced AS (
  SELECT *, CAST(printf('%.2f', CASE WHEN CAST(stays_in_weekend_nights AS DOUBLE) >= 0 AND CAST(stays_in_week_nights AS DOUBLE) >= 0
                                THEN CAST(avg_price_per_room AS DOUBLE) * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE))
                                ELSE -1 END) AS DECIMAL(18, 2)) AS price
  FROM entries)
SELECT arrival_year, arrival_month, count(*) FILTER (WHERE NOT gone) AS bookings,
       CAST(coalesce(sum(price) FILTER (WHERE NOT gone AND open AND price > 0), 0) AS DECIMAL(28, 2)) AS revenue,
       bool_or(changed) AS refreshed
FROM priced GROUP BY arrival_year, arrival_month
