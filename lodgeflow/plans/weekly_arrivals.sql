SELECT CAST(arrival_year AS INTEGER) AS arrival_year,
       CAST(arrival_date_week_number AS INTEGER) AS week_number,
       count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = '0') AS not_canceled
FROM hotel_booking
GROUP BY 1, 2
