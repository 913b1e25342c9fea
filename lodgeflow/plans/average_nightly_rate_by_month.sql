SELECT arrival_year, arrival_month, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue,
       sum(stays_in_weekend_nights + stays_in_week_nights) AS nights,
       CAST(sum(price) AS DOUBLE) / sum(stays_in_weekend_nights + stays_in_week_nights) AS adr
FROM bookings WHERE booking_status = '0' AND price > 0
GROUP BY arrival_year, arrival_month
