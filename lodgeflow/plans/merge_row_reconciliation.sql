WITH f AS (
  SELECT 'hotel' AS feed, booking_status AS status,
         CAST(stays_in_weekend_nights AS DOUBLE) AS we, CAST(stays_in_week_nights AS DOUBLE) AS wk,
         CAST(avg_price_per_room AS DOUBLE) AS rate
  FROM hotel_booking
  UNION ALL
  SELECT 'reservations', CASE WHEN booking_status IS NOT DISTINCT FROM 'Canceled' THEN '1' ELSE '0' END,
         CAST(stays_in_weekend_nights AS DOUBLE), CAST(stays_in_week_nights AS DOUBLE),
         CAST(avg_price_per_room AS DOUBLE)
  FROM customer_reservations),
p AS (
  SELECT feed, status, we, wk,
         CAST(printf('%.2f', CASE WHEN we >= 0 AND wk >= 0 THEN rate * (wk + we) ELSE -1 END)
              AS DECIMAL(18, 2)) AS price
  FROM f)
SELECT feed, count(*) AS input_rows, count(*) AS output_rows,
       count(*) FILTER (WHERE status = '0') AS not_canceled_rows,
       count(*) FILTER (WHERE status = '0' AND price > 0) AS priced_rows,
       count(*) FILTER (WHERE we < 0 OR wk < 0) AS negative_night_rows
FROM p GROUP BY feed
