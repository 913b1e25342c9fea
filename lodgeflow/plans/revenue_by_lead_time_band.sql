WITH b AS (
SELECT booking_status,
       CAST(arrival_year AS INTEGER) AS arrival_year,
       CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                           'August', 'September', 'October', 'November', 'December'],
                          arrival_month) AS INTEGER) AS arrival_month,
       CAST(stays_in_weekend_nights AS DOUBLE) AS stays_in_weekend_nights,
       CAST(stays_in_week_nights AS DOUBLE) AS stays_in_week_nights,
       market_segment_type,
       country,
       CAST(printf('%.2f', CASE WHEN CAST(stays_in_weekend_nights AS DOUBLE) >= 0
                                 AND CAST(stays_in_week_nights AS DOUBLE) >= 0
                            THEN CAST(avg_price_per_room AS DOUBLE)
                                 * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE))
                            ELSE -1 END) AS DECIMAL(18, 2)) AS price,
       lead_time
FROM hotel_booking
UNION ALL
SELECT CASE WHEN booking_status IS NOT DISTINCT FROM 'Canceled' THEN '1' ELSE '0' END,
       CAST(arrival_year AS INTEGER),
       CAST(arrival_month AS INTEGER),
       CAST(stays_in_weekend_nights AS DOUBLE),
       CAST(stays_in_week_nights AS DOUBLE),
       market_segment_type,
       NULL,
       CAST(printf('%.2f', CASE WHEN CAST(stays_in_weekend_nights AS DOUBLE) >= 0
                                 AND CAST(stays_in_week_nights AS DOUBLE) >= 0
                            THEN CAST(avg_price_per_room AS DOUBLE)
                                 * (CAST(stays_in_week_nights AS DOUBLE) + CAST(stays_in_weekend_nights AS DOUBLE))
                            ELSE -1 END) AS DECIMAL(18, 2)),
       lead_time
FROM customer_reservations
),
banded AS (
  SELECT CASE WHEN NOT coalesce(regexp_matches(lead_time, '^[+-]?[0-9]+$'), false)
                   OR TRY_CAST(lead_time AS INTEGER) IS NULL
                   OR TRY_CAST(lead_time AS INTEGER) < 0 THEN 'unknown'
              WHEN CAST(lead_time AS INTEGER) <= 7 THEN '0-7'
              WHEN CAST(lead_time AS INTEGER) <= 30 THEN '8-30'
              WHEN CAST(lead_time AS INTEGER) <= 90 THEN '31-90'
              WHEN CAST(lead_time AS INTEGER) <= 180 THEN '91-180'
              WHEN CAST(lead_time AS INTEGER) <= 365 THEN '181-365'
              ELSE '366+' END AS lead_band, price
  FROM b WHERE booking_status = '0' AND price > 0)
SELECT lead_band, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue, count(*) AS bookings,
       CAST(sum(price) AS DOUBLE) / count(*) AS revenue_per_booking
FROM banded GROUP BY lead_band
