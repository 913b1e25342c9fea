WITH rows AS (
  SELECT 'hotel' AS feed, CAST(arrival_year AS INTEGER) AS arrival_year,
         CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                             'August', 'September', 'October', 'November', 'December'],
                            arrival_month) AS INTEGER) AS arrival_month, landed_at
  FROM hotel_booking
  UNION ALL
  SELECT 'reservations', CAST(arrival_year AS INTEGER), CAST(arrival_month AS INTEGER), landed_at
  FROM customer_reservations),
d AS (
  SELECT feed, arrival_year, arrival_month,
         (epoch_us(landed_at) - epoch_us(make_timestamp(arrival_year, arrival_month, 1, 0, 0, 0)
                                         + INTERVAL 1 MONTH)) AS late_us
  FROM rows)
SELECT feed, arrival_year, arrival_month, count(*) AS rows,
       count(*) FILTER (WHERE late_us >= 0) AS late_rows,
       CAST(max(floor(late_us / 86400000000)) FILTER (WHERE late_us >= 0) AS INTEGER) AS max_days_late
FROM d GROUP BY 1, 2, 3
