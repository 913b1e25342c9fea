WITH r AS (
  SELECT Booking_ID, landed_at,
         CASE WHEN booking_status IS NOT DISTINCT FROM 'Canceled' THEN '1' ELSE '0' END AS booking_status,
         CAST(arrival_year AS INTEGER) AS arrival_year,
         CAST(arrival_month AS INTEGER) AS arrival_month,
         CAST(printf('%.2f', CASE WHEN CAST(stays_in_weekend_nights AS DOUBLE) >= 0
                                   AND CAST(stays_in_week_nights AS DOUBLE) >= 0
                              THEN CAST(avg_price_per_room AS DOUBLE)
                                   * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE))
                              ELSE -1 END) AS DECIMAL(18, 2)) AS price
  FROM customer_reservations
),
latest AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY Booking_ID ORDER BY landed_at DESC) = 1
),
d AS (
  SELECT arrival_year, arrival_month, sum(price) AS revenue, count(*) AS bookings
  FROM r WHERE booking_status = '0' AND price > 0 GROUP BY 1, 2
),
l AS (
  SELECT arrival_year, arrival_month, sum(price) AS revenue, count(*) AS bookings
  FROM latest WHERE booking_status = '0' AND price > 0 GROUP BY 1, 2
)
SELECT coalesce(d.arrival_year, l.arrival_year) AS arrival_year,
       coalesce(d.arrival_month, l.arrival_month) AS arrival_month,
       CAST(coalesce(d.revenue, 0) AS DECIMAL(28, 2)) AS delivered_revenue,
       CAST(coalesce(l.revenue, 0) AS DECIMAL(28, 2)) AS latest_revenue,
       CAST(coalesce(l.revenue, 0) - coalesce(d.revenue, 0) AS DECIMAL(28, 2)) AS revenue_change,
       coalesce(d.bookings, 0) AS delivered_bookings,
       coalesce(l.bookings, 0) AS latest_bookings
FROM d FULL OUTER JOIN l ON d.arrival_year = l.arrival_year AND d.arrival_month = l.arrival_month
