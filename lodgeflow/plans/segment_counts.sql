SELECT arrival_month, market_segment_type, count(*) AS bookings
FROM bookings WHERE booking_status = '0' AND market_segment_type <> ''
GROUP BY arrival_month, market_segment_type
