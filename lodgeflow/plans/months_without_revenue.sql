SELECT arrival_year, arrival_month,
       arrival_year || '-' || monthname(make_date(2000, arrival_month, 1)) AS period,
       count(*) AS bookings
FROM bookings WHERE booking_status = '0'
GROUP BY arrival_year, arrival_month
HAVING count(*) FILTER (WHERE price > 0) = 0
