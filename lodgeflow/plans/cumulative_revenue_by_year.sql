SELECT arrival_year, arrival_month, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(sum(price)) OVER (PARTITION BY arrival_year ORDER BY arrival_month) AS DECIMAL(28, 2)) AS ytd_revenue
FROM bookings WHERE booking_status = '0' AND price > 0
GROUP BY arrival_year, arrival_month
