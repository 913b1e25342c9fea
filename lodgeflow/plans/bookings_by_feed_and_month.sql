SELECT 'hotel' AS feed, CAST(arrival_year AS INTEGER) AS arrival_year,
       CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                           'August', 'September', 'October', 'November', 'December'],
                          arrival_month) AS INTEGER) AS arrival_month,
       count(*) AS bookings, count(*) FILTER (WHERE booking_status = '0') AS not_canceled
FROM hotel_booking GROUP BY 1, 2, 3
UNION ALL
SELECT 'reservations', CAST(arrival_year AS INTEGER), CAST(arrival_month AS INTEGER),
       count(*), count(*) FILTER (WHERE booking_status IS DISTINCT FROM 'Canceled')
FROM customer_reservations GROUP BY 1, 2, 3
