SELECT *, CAST(printf('%.2f', CASE WHEN CAST(stays_in_weekend_nights AS DOUBLE) >= 0
                                 AND CAST(stays_in_week_nights AS DOUBLE) >= 0
                            THEN CAST(avg_price_per_room AS DOUBLE)
                                 * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE))
                            ELSE -1 END) AS DECIMAL(18, 2)) AS price
FROM hotel_booking
