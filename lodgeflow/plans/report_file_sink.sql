SELECT CAST(row_number() OVER (ORDER BY sum(price) DESC, arrival_year || '-' || arrival_month) AS INTEGER) AS line_no,
       arrival_year || '-' || monthname(make_date(2000, arrival_month, 1)) AS period,
       printf('%.2f', sum(price)) AS revenue_text
FROM bookings WHERE booking_status = '0' AND price > 0
GROUP BY arrival_year, arrival_month
