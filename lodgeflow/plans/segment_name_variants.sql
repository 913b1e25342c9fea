WITH v AS (
  SELECT lower(regexp_replace(market_segment_type, '^\s+|\s+$', '', 'g')) AS folded,
         market_segment_type AS variant, count(*) AS rows
  FROM (SELECT market_segment_type FROM hotel_booking
        UNION ALL SELECT market_segment_type FROM customer_reservations)
  WHERE market_segment_type IS NOT NULL
  GROUP BY 1, 2)
SELECT folded, variant, rows FROM v
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
