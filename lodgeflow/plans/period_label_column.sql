SELECT arrival_year, arrival_month,
       arrival_year || '-' || monthname(make_date(2000, arrival_month, 1)) AS period
FROM bookings
