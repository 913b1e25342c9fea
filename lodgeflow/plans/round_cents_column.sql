SELECT feed, amount, CAST(printf('%.2f', amount) AS DECIMAL(18, 2)) AS cents
FROM (SELECT 'hotel' AS feed,
             CAST(avg_price_per_room AS DOUBLE)
             * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE)) AS amount
      FROM hotel_booking
      UNION ALL
      SELECT 'reservations',
             CAST(avg_price_per_room AS DOUBLE)
             * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE))
      FROM customer_reservations)
