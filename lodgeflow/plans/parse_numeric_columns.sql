SELECT 'hotel' AS feed, CAST(arrival_year AS INTEGER) AS arrival_year,
       CAST(stays_in_weekend_nights AS DOUBLE) AS stays_in_weekend_nights,
       CAST(stays_in_week_nights AS DOUBLE) AS stays_in_week_nights,
       CAST(avg_price_per_room AS DOUBLE) AS avg_price_per_room
FROM hotel_booking
UNION ALL
SELECT 'reservations', CAST(arrival_year AS INTEGER), CAST(stays_in_weekend_nights AS DOUBLE),
       CAST(stays_in_week_nights AS DOUBLE), CAST(avg_price_per_room AS DOUBLE)
FROM customer_reservations
