SELECT * EXCLUDE (hotel, arrival_date_week_number, email, avg_price_per_room, lead_time,
                  arrival_date_day_of_month, source_file, landed_at)
FROM hotel_booking
