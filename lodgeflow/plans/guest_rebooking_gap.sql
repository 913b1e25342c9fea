WITH parts AS (
  SELECT email,
         CASE WHEN regexp_matches(arrival_year, '^[+-]?[0-9]+$') THEN TRY_CAST(arrival_year AS INTEGER) END AS y,
         CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                             'August', 'September', 'October', 'November', 'December'],
                            arrival_month) AS INTEGER) AS m,
         CASE WHEN regexp_matches(arrival_date_day_of_month, '^[+-]?[0-9]+$')
              THEN TRY_CAST(arrival_date_day_of_month AS INTEGER) END AS d
  FROM hotel_booking
),
dated AS (
  SELECT email,
         CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d >= 1
              THEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS dt
  FROM parts
),
gaps AS (
  SELECT CAST(year(dt) AS INTEGER) AS arrival_year, email,
         CAST(date_diff('day', lag(dt) OVER (PARTITION BY email ORDER BY dt), dt) AS INTEGER) AS gap
  FROM dated WHERE email IS NOT NULL AND dt IS NOT NULL
),
r AS (SELECT * FROM gaps WHERE gap IS NOT NULL),
med AS (
  SELECT arrival_year, gap AS median_gap_days FROM (
    SELECT arrival_year, gap, row_number() OVER (PARTITION BY arrival_year ORDER BY gap) AS rn,
           count(*) OVER (PARTITION BY arrival_year) AS n
    FROM r)
  WHERE rn = (n + 1) // 2
)
SELECT r.arrival_year, count(*) AS rebookings, count(DISTINCT email) AS guests,
       count(*) FILTER (WHERE gap = 0) AS same_day_rebookings,
       avg(gap) AS mean_gap_days, med.median_gap_days
FROM r JOIN med ON r.arrival_year = med.arrival_year
GROUP BY r.arrival_year, med.median_gap_days
