SELECT CAST(stays_in_weekend_nights + stays_in_week_nights AS BIGINT) AS total_nights,
       count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = '0') AS not_canceled
FROM bookings
WHERE stays_in_weekend_nights >= 0 AND stays_in_week_nights >= 0
GROUP BY 1
