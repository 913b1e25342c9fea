SELECT * FROM bookings WHERE stays_in_weekend_nights < 0 OR stays_in_week_nights < 0
