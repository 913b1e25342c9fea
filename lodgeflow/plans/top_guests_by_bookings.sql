SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, email) AS INTEGER) AS guest_rank,
       email, count(*) AS bookings
FROM hotel_booking WHERE email IS NOT NULL
GROUP BY email
QUALIFY row_number() OVER (ORDER BY count(*) DESC, email) <= 20
