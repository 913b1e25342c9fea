WITH booked AS (SELECT DISTINCT email, hotel FROM hotel_booking WHERE email IS NOT NULL AND hotel IS NOT NULL),
sizes AS (SELECT hotel, count(*) AS n FROM booked GROUP BY hotel),
alike AS (
  SELECT a.hotel AS because_of, b.hotel, count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS score
  FROM booked a JOIN booked b ON a.email = b.email AND a.hotel <> b.hotel JOIN sizes x ON x.hotel = a.hotel JOIN sizes y ON y.hotel = b.hotel
  GROUP BY a.hotel, b.hotel),
ranked AS (
  SELECT email, s.hotel, s.because_of, s.score, row_number() OVER (PARTITION BY email ORDER BY s.score DESC, s.hotel, s.because_of) AS place
  FROM booked g JOIN alike s ON s.because_of = g.hotel
  WHERE NOT EXISTS (SELECT 1 FROM booked o WHERE o.email = g.email AND o.hotel = s.hotel))
SELECT email, hotel, because_of, score FROM ranked WHERE place = 1
