WITH rows AS (
  SELECT lead_time, market_segment_type FROM hotel_booking
  UNION ALL
  SELECT lead_time, market_segment_type FROM customer_reservations
),
counts AS (
  SELECT CASE WHEN NOT coalesce(regexp_matches(lead_time, '^[+-]?[0-9]+$'), false)
                   OR TRY_CAST(lead_time AS INTEGER) IS NULL
                   OR TRY_CAST(lead_time AS INTEGER) < 0 THEN 'unknown'
              WHEN CAST(lead_time AS INTEGER) <= 7 THEN '0-7'
              WHEN CAST(lead_time AS INTEGER) <= 30 THEN '8-30'
              WHEN CAST(lead_time AS INTEGER) <= 90 THEN '31-90'
              WHEN CAST(lead_time AS INTEGER) <= 180 THEN '91-180'
              WHEN CAST(lead_time AS INTEGER) <= 365 THEN '181-365'
              ELSE '366+' END AS lead_band,
         lower(regexp_replace(market_segment_type, '^\s+|\s+$', '', 'g')) AS segment,
         count(*) AS bookings
  FROM rows GROUP BY 1, 2
)
SELECT lead_band, segment, bookings,
       CAST(sum(bookings) OVER (PARTITION BY lead_band) AS BIGINT) AS band_bookings,
       bookings / sum(bookings) OVER (PARTITION BY lead_band) AS share
FROM counts
