SELECT Booking_ID, booking_status,
       CASE WHEN booking_status IS NOT DISTINCT FROM 'Canceled' THEN '1' ELSE '0' END AS cancel_flag
FROM customer_reservations
