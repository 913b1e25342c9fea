SELECT arrival_month, CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                     'August', 'September', 'October', 'November', 'December'], arrival_month) AS INTEGER) AS month_number
FROM hotel_booking
