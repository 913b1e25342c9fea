SELECT arrival_month, monthname(make_date(2000, arrival_month, 1)) AS month_name, market_segment_type
FROM bookings WHERE booking_status = '0' AND market_segment_type <> ''
GROUP BY arrival_month, market_segment_type
QUALIFY row_number() OVER (PARTITION BY arrival_month ORDER BY count(*) DESC, market_segment_type) = 1
