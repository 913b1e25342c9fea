SELECT country, count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = '1') AS canceled,
       CAST(count(*) FILTER (WHERE booking_status = '1') AS DOUBLE) / count(*) AS cancel_rate
FROM hotel_booking
GROUP BY country
