SELECT arrival_year, arrival_month,
       sum(stays_in_weekend_nights) AS weekend_nights,
       sum(stays_in_weekend_nights + stays_in_week_nights) AS total_nights,
       sum(stays_in_weekend_nights) / sum(stays_in_weekend_nights + stays_in_week_nights) AS weekend_share
FROM bookings
WHERE booking_status = '0' AND stays_in_weekend_nights >= 0 AND stays_in_week_nights >= 0
  AND stays_in_weekend_nights + stays_in_week_nights > 0
GROUP BY arrival_year, arrival_month
