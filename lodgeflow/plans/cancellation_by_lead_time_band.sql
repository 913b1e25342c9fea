WITH rows AS (
  SELECT lead_time, booking_status = '1' AS canceled FROM hotel_booking
  UNION ALL
  SELECT lead_time, booking_status = 'Canceled' FROM customer_reservations),
banded AS (
  SELECT CASE WHEN NOT coalesce(regexp_matches(lead_time, '^[+-]?[0-9]+$'), false)
                   OR TRY_CAST(lead_time AS INTEGER) IS NULL
                   OR TRY_CAST(lead_time AS INTEGER) < 0 THEN 'unknown'
              WHEN CAST(lead_time AS INTEGER) <= 7 THEN '0-7'
              WHEN CAST(lead_time AS INTEGER) <= 30 THEN '8-30'
              WHEN CAST(lead_time AS INTEGER) <= 90 THEN '31-90'
              WHEN CAST(lead_time AS INTEGER) <= 180 THEN '91-180'
              WHEN CAST(lead_time AS INTEGER) <= 365 THEN '181-365'
              ELSE '366+' END AS lead_band,
         coalesce(canceled, false) AS canceled
  FROM rows)
SELECT lead_band, count(*) AS bookings, count(*) FILTER (WHERE canceled) AS canceled,
       CAST(count(*) FILTER (WHERE canceled) AS DOUBLE) / count(*) AS cancel_rate
FROM banded GROUP BY lead_band
