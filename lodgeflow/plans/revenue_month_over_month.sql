WITH m AS (
  SELECT arrival_year, arrival_month, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
  FROM bookings WHERE booking_status = '0' AND price > 0
  GROUP BY arrival_year, arrival_month)
SELECT m.arrival_year, m.arrival_month, m.revenue, p.revenue AS prev_revenue,
       CAST(m.revenue - p.revenue AS DECIMAL(29, 2)) AS change
FROM m LEFT JOIN m AS p
  ON p.arrival_year * 12 + p.arrival_month = m.arrival_year * 12 + m.arrival_month - 1
