SELECT * FROM bookings WHERE price > 0
