WITH price AS (
  SELECT CAST(row_number() OVER (ORDER BY sum(price) DESC, arrival_year || '-' || arrival_month) AS INTEGER) AS line_no,
         arrival_year || '-' || monthname(make_date(2000, arrival_month, 1)) AS key,
         printf('%.2f', sum(price)) AS value
  FROM bookings WHERE booking_status = '0' AND price > 0
  GROUP BY arrival_year, arrival_month),
seg AS (
  SELECT arrival_month, market_segment_type
  FROM bookings WHERE booking_status = '0' AND market_segment_type <> ''
  GROUP BY arrival_month, market_segment_type
  QUALIFY row_number() OVER (PARTITION BY arrival_month ORDER BY count(*) DESC, market_segment_type) = 1)
SELECT 'Price' AS report, line_no, key, value FROM price
UNION ALL
SELECT 'MarketSegment', CAST(row_number() OVER (ORDER BY arrival_month) AS INTEGER),
       monthname(make_date(2000, arrival_month, 1)), market_segment_type
FROM seg
