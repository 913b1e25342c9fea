SELECT arrival_year, arrival_month,
       count(*) FILTER (WHERE price > 0) AS positive,
       count(*) FILTER (WHERE price = 0) AS zero,
       count(*) FILTER (WHERE price = -1) AS minus_one,
       count(*) FILTER (WHERE price < 0 AND price <> -1) AS other_negative
FROM bookings
GROUP BY arrival_year, arrival_month
