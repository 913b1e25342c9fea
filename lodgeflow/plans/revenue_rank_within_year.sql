SELECT arrival_year, arrival_month, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue,
       CAST(row_number() OVER (PARTITION BY arrival_year ORDER BY sum(price) DESC, arrival_month) AS INTEGER)
           AS rank_in_year
FROM bookings WHERE booking_status = '0' AND price > 0
GROUP BY arrival_year, arrival_month
