WITH spells AS (
  SELECT Booking_ID, min(landed_at) AS start, min(landed_at) FILTER (WHERE booking_status = 'Canceled') AS gone,
         arg_min(market_segment_type, landed_at) AS market_segment_type
  FROM customer_reservations GROUP BY Booking_ID),
durations AS (
  SELECT market_segment_type, gone IS NOT NULL AS canceled,
         CAST((epoch_us(coalesce(gone, (SELECT max(landed_at) FROM customer_reservations))) - epoch_us(start)) // 86400000000 AS INTEGER) AS day
  FROM spells),
days AS (
  SELECT d.market_segment_type, d.day, count(*) AS canceled,
         (SELECT count(*) FROM durations o WHERE o.market_segment_type = d.market_segment_type AND o.day >= d.day) AS at_risk
  FROM durations d WHERE canceled GROUP BY d.market_segment_type, d.day)
SELECT market_segment_type, day, at_risk, canceled,
       product(1 - CAST(canceled AS DOUBLE) / at_risk) OVER (PARTITION BY market_segment_type ORDER BY day) AS standing_share
FROM days
