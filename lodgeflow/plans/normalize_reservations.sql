SELECT CASE WHEN booking_status IS NOT DISTINCT FROM 'Canceled' THEN '1' ELSE '0' END AS booking_status,
       CAST(arrival_year AS INTEGER) AS arrival_year,
       CAST(arrival_month AS INTEGER) AS arrival_month,
       CAST(stays_in_weekend_nights AS DOUBLE) AS stays_in_weekend_nights,
       CAST(stays_in_week_nights AS DOUBLE) AS stays_in_week_nights,
       market_segment_type,
       CAST(printf('%.2f', CASE WHEN CAST(stays_in_weekend_nights AS DOUBLE) >= 0
                                 AND CAST(stays_in_week_nights AS DOUBLE) >= 0
                            THEN CAST(avg_price_per_room AS DOUBLE)
                                 * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE))
                            ELSE -1 END) AS DECIMAL(18, 2)) AS price
FROM customer_reservations
