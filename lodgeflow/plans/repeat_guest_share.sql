WITH g AS (
  SELECT CAST(arrival_year AS INTEGER) AS arrival_year, email, count(*) AS n
  FROM hotel_booking WHERE email IS NOT NULL
  GROUP BY 1, 2)
SELECT arrival_year, count(*) AS guests,
       count(*) FILTER (WHERE n >= 2) AS repeat_guests,
       CAST(sum(n) AS BIGINT) AS bookings,
       CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT) AS repeat_bookings,
       CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS DOUBLE) / sum(n) AS repeat_share
FROM g GROUP BY arrival_year
