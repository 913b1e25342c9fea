SELECT * FROM bookings WHERE booking_status = '0'
