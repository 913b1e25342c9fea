SELECT arrival_month, market_segment_type, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
FROM bookings WHERE booking_status = '0' AND price > 0 AND market_segment_type <> ''
GROUP BY arrival_month, market_segment_type
QUALIFY row_number() OVER (PARTITION BY arrival_month ORDER BY sum(price) DESC, market_segment_type) = 1
