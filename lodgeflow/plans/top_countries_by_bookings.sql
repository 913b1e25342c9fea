SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS country_rank,
       country, count(*) AS bookings
FROM hotel_booking WHERE booking_status = '0' AND country IS NOT NULL
GROUP BY country
QUALIFY row_number() OVER (ORDER BY count(*) DESC, country) <= 10
