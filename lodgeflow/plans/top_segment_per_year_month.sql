SELECT arrival_year, arrival_month, market_segment_type, count(*) AS bookings
FROM bookings WHERE booking_status = '0' AND market_segment_type <> ''
GROUP BY arrival_year, arrival_month, market_segment_type
QUALIFY row_number() OVER (PARTITION BY arrival_year, arrival_month
                           ORDER BY count(*) DESC, market_segment_type) = 1
