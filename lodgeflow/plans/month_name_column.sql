SELECT arrival_month, monthname(make_date(2000, arrival_month, 1)) AS month_name FROM bookings
