SELECT arrival_year, arrival_month, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue, count(*) AS bookings
FROM bookings WHERE booking_status = '0' AND price > 0
GROUP BY arrival_year, arrival_month
