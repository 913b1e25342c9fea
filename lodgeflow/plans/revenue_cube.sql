WITH feeds AS (
  SELECT 'hotel' AS feed, CAST(arrival_year AS INTEGER) AS arrival_year,
         CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October',
                             'November', 'December'], arrival_month) AS INTEGER) AS arrival_month,
         market_segment_type, country, stays_in_weekend_nights, stays_in_week_nights, avg_price_per_room
  FROM hotel_booking WHERE booking_status = '0'
  UNION ALL
  SELECT 'reservations', CAST(arrival_year AS INTEGER), CAST(arrival_month AS INTEGER), market_segment_type, NULL,
         stays_in_weekend_nights, stays_in_week_nights, avg_price_per_room
  FROM customer_reservations WHERE booking_status IS DISTINCT FROM 'Canceled'),
priced AS (
  SELECT feed, arrival_year, arrival_month, market_segment_type, country,
         CAST(printf('%.2f', CAST(avg_price_per_room AS DOUBLE) * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE)))
              AS DECIMAL(18, 2)) AS price
  FROM feeds WHERE CAST(stays_in_weekend_nights AS DOUBLE) >= 0 AND CAST(stays_in_week_nights AS DOUBLE) >= 0)
SELECT concat_ws(',', CASE WHEN grouping(feed) = 0 THEN 'feed' END, CASE WHEN grouping(arrival_year) = 0 THEN 'arrival_year' END,
                 CASE WHEN grouping(arrival_month) = 0 THEN 'arrival_month' END, CASE WHEN grouping(market_segment_type) = 0 THEN 'market_segment_type' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END) AS grouped_by,
       feed, arrival_year, arrival_month, market_segment_type, country, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue, count(*) AS bookings
FROM priced WHERE price > 0
GROUP BY CUBE (feed, arrival_year, arrival_month, market_segment_type, country)
