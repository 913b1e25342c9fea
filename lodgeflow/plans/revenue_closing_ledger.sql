WITH versions AS (
  SELECT 'h' AS feed, '' AS id, row_number() OVER () AS n, CAST(arrival_year AS INTEGER) AS y,
         CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October',
                             'November', 'December'], arrival_month) AS INTEGER) AS m,
         booking_status = '0' AS open, stays_in_weekend_nights, stays_in_week_nights, avg_price_per_room, landed_at, NULL AS replaced_at
  FROM (SELECT DISTINCT * FROM hotel_booking)
  UNION ALL
  SELECT 'r', Booking_ID, 0, CAST(arrival_year AS INTEGER), CAST(arrival_month AS INTEGER), booking_status IS DISTINCT FROM 'Canceled',
         stays_in_weekend_nights, stays_in_week_nights, avg_price_per_room, landed_at, lead(landed_at) OVER (PARTITION BY Booking_ID ORDER BY landed_at)
  FROM (SELECT DISTINCT ON (Booking_ID, landed_at) * FROM customer_reservations)),
earning AS (
  SELECT *, CAST(printf('%.2f', CASE WHEN CAST(stays_in_weekend_nights AS DOUBLE) >= 0 AND CAST(stays_in_week_nights AS DOUBLE) >= 0
                                THEN CAST(avg_price_per_room AS DOUBLE) * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE))
                                ELSE -1 END) AS DECIMAL(18, 2)) AS price
  FROM versions WHERE open),
closings AS (
  SELECT unnest(generate_series(TIMESTAMP '2017-01-01', (SELECT date_trunc('month', max(landed_at) AT TIME ZONE 'UTC') + INTERVAL 1 MONTH FROM versions),
                                INTERVAL 1 MONTH)) AS closing),
months AS (SELECT DISTINCT y, m FROM versions),
-- the figures of every arrival month at every closing, worked out afresh
figures AS (
  SELECT closing, y, m, coalesce(sum(price), 0) AS revenue, count(price) AS n
  FROM closings CROSS JOIN months LEFT JOIN (SELECT y, m, price, landed_at AT TIME ZONE 'UTC' AS landed, replaced_at AT TIME ZONE 'UTC' AS replaced
                                             FROM earning WHERE price > 0) USING (y, m)
  WHERE landed IS NULL OR (landed < closing AND (replaced IS NULL OR replaced >= closing) AND closing >= make_timestamp(y, m, 1, 0, 0, 0) + INTERVAL 1 MONTH)
  GROUP BY closing, y, m),
steps AS (
  SELECT c.closing, k.y, k.m, coalesce(revenue, 0) AS revenue, coalesce(n, 0) AS n
  FROM closings c CROSS JOIN months k LEFT JOIN figures f ON f.closing = c.closing AND f.y = k.y AND f.m = k.m),
posted AS (
  SELECT closing, y, m, revenue - lag(revenue, 1, 0) OVER w AS revenue_posted, n - lag(n, 1, 0) OVER w AS bookings_posted
  FROM steps WINDOW w AS (PARTITION BY y, m ORDER BY closing))
SELECT CAST(closing AS DATE) AS closing_date, y AS arrival_year, m AS arrival_month, CAST(revenue_posted AS DECIMAL(28, 2)) AS revenue_posted, bookings_posted
FROM posted WHERE revenue_posted <> 0 OR bookings_posted <> 0
