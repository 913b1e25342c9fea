SELECT arrival_month, monthname(make_date(2000, arrival_month, 1)) AS month_name,
       segment_folded, count(*) AS bookings
FROM (SELECT arrival_month, lower(regexp_replace(market_segment_type, '^\s+|\s+$', '', 'g')) AS segment_folded
      FROM bookings WHERE booking_status = '0')
WHERE segment_folded <> ''
GROUP BY arrival_month, segment_folded
QUALIFY row_number() OVER (PARTITION BY arrival_month ORDER BY count(*) DESC, segment_folded) = 1
