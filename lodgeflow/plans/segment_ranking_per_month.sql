SELECT arrival_month, market_segment_type, count(*) AS bookings,
       CAST(row_number() OVER (PARTITION BY arrival_month ORDER BY count(*) DESC, market_segment_type) AS INTEGER)
           AS segment_rank
FROM bookings WHERE booking_status = '0' AND market_segment_type <> ''
GROUP BY arrival_month, market_segment_type
