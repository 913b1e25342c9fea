WITH b AS (
SELECT 'hotel' AS feed, booking_status,
       CAST(arrival_year AS INTEGER) AS arrival_year,
       CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                           'August', 'September', 'October', 'November', 'December'],
                          arrival_month) AS INTEGER) AS arrival_month,
       CAST(printf('%.2f', CASE WHEN CAST(stays_in_weekend_nights AS DOUBLE) >= 0
                                 AND CAST(stays_in_week_nights AS DOUBLE) >= 0
                            THEN CAST(avg_price_per_room AS DOUBLE)
                                 * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE))
                            ELSE -1 END) AS DECIMAL(18, 2)) AS price,
       landed_at
FROM hotel_booking
UNION ALL
SELECT 'reservations', CASE WHEN booking_status IS NOT DISTINCT FROM 'Canceled' THEN '1' ELSE '0' END,
       CAST(arrival_year AS INTEGER),
       CAST(arrival_month AS INTEGER),
       CAST(printf('%.2f', CASE WHEN CAST(stays_in_weekend_nights AS DOUBLE) >= 0
                                 AND CAST(stays_in_week_nights AS DOUBLE) >= 0
                            THEN CAST(avg_price_per_room AS DOUBLE)
                                 * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE))
                            ELSE -1 END) AS DECIMAL(18, 2)),
       landed_at
FROM customer_reservations
),
d AS (
  SELECT feed, price,
         epoch_us(landed_at) - epoch_us(make_timestamp(arrival_year, arrival_month, 1, 0, 0, 0)
                                        + INTERVAL 1 MONTH) AS late_us
  FROM b WHERE booking_status = '0' AND price > 0
)
SELECT feed,
       CASE WHEN late_us < 0 THEN 'on_time'
            WHEN floor(late_us / 86400000000) <= 6 THEN '0-6'
            WHEN floor(late_us / 86400000000) <= 29 THEN '7-29'
            WHEN floor(late_us / 86400000000) <= 89 THEN '30-89'
            ELSE '90+' END AS delay_band,
       CAST(sum(price) AS DECIMAL(28, 2)) AS revenue, count(*) AS bookings
FROM d GROUP BY 1, 2
