WITH r AS (
  SELECT 'hotel' AS feed, market_segment_type, CAST(avg_price_per_room AS DOUBLE) AS rate, source_file
  FROM hotel_booking
  UNION ALL
  SELECT 'reservations', market_segment_type, CAST(avg_price_per_room AS DOUBLE), source_file
  FROM customer_reservations),
ranked AS (
  SELECT feed, market_segment_type, rate,
         row_number() OVER (PARTITION BY feed, market_segment_type ORDER BY rate) AS pos,
         count(*) OVER (PARTITION BY feed, market_segment_type) AS n
  FROM r WHERE rate > 0),
med AS (
  SELECT feed, market_segment_type, rate AS group_median FROM ranked WHERE pos = ceil(n / 2))
SELECT r.feed, r.market_segment_type, r.rate, med.group_median, r.source_file
FROM r JOIN med ON r.feed = med.feed AND r.market_segment_type IS NOT DISTINCT FROM med.market_segment_type
WHERE r.rate > 10 * med.group_median
