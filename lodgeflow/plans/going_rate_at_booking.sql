WITH rates AS (
  SELECT market_segment_type AS segment, CAST(arrival_year AS INTEGER) AS y, CAST(arrival_month AS INTEGER) AS m, landed_at,
         arg_max(CAST(avg_price_per_room AS DOUBLE), Booking_ID) AS rate
  FROM customer_reservations WHERE CAST(avg_price_per_room AS DOUBLE) > 0
  GROUP BY ALL),
bookings AS (
  SELECT hotel, market_segment_type, CAST(arrival_year AS INTEGER) AS arrival_year,
         CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October',
                             'November', 'December'], arrival_month) AS INTEGER) AS arrival_month,
         landed_at, CAST(avg_price_per_room AS DOUBLE) AS rate,
         CASE market_segment_type WHEN 'Online TA' THEN 'Online' WHEN 'Offline TA/TO' THEN 'Offline' ELSE market_segment_type END AS segment
  FROM hotel_booking)
SELECT b.hotel, b.market_segment_type, b.arrival_year, b.arrival_month, b.landed_at, b.rate,
       r.rate AS going_rate, r.landed_at AS going_rate_landed_at
FROM bookings b ASOF LEFT JOIN rates r
  ON b.segment = r.segment AND b.arrival_year = r.y AND b.arrival_month = r.m AND b.landed_at > r.landed_at
