SELECT arrival_year, market_segment_type, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(price) AS DOUBLE) / CAST(sum(sum(price)) OVER (PARTITION BY arrival_year) AS DOUBLE) AS share
FROM bookings WHERE booking_status = '0' AND price > 0
GROUP BY arrival_year, market_segment_type
