WITH rows AS (
  SELECT market_segment_type, country,
         CASE WHEN NOT coalesce(regexp_matches(lead_time, '^[+-]?[0-9]+$'), false) OR TRY_CAST(lead_time AS INTEGER) < 0 THEN NULL
              WHEN CAST(lead_time AS INTEGER) <= 7 THEN '0-7' WHEN CAST(lead_time AS INTEGER) <= 30 THEN '8-30'
              WHEN CAST(lead_time AS INTEGER) <= 90 THEN '31-90' WHEN CAST(lead_time AS INTEGER) <= 180 THEN '91-180'
              WHEN CAST(lead_time AS INTEGER) <= 365 THEN '181-365' ELSE '366+' END AS lead_band,
         CASE WHEN CAST(stays_in_weekend_nights AS DOUBLE) >= 0 AND CAST(stays_in_week_nights AS DOUBLE) >= 0
              THEN CAST(stays_in_weekend_nights AS DOUBLE) + CAST(stays_in_week_nights AS DOUBLE) END AS nights,
         CAST(booking_status = '1' AS INTEGER) AS gone
  FROM hotel_booking),
masks AS (SELECT unnest(range(0, 16)) AS mask),
-- each row once under every choice of its traits; the choice of none is the whole table
sets AS (
  SELECT mask, CASE WHEN mask & 1 > 0 THEN market_segment_type END AS market_segment_type, CASE WHEN mask & 2 > 0 THEN country END AS country,
         CASE WHEN mask & 4 > 0 THEN lead_band END AS lead_band, CASE WHEN mask & 8 > 0 THEN nights END AS nights,
         count(*) AS bookings, sum(gone) AS canceled, sum(gone) / count(*) AS rate
  FROM rows, masks
  WHERE (mask & 1 = 0 OR market_segment_type IS NOT NULL) AND (mask & 2 = 0 OR country IS NOT NULL)
    AND (mask & 4 = 0 OR lead_band IS NOT NULL) AND (mask & 8 = 0 OR nights IS NOT NULL)
  GROUP BY ALL)
SELECT s.market_segment_type, s.country, s.lead_band, s.nights, s.bookings, CAST(s.canceled AS BIGINT) AS canceled, s.rate AS cancel_rate,
       s.rate / (SELECT rate FROM sets WHERE mask = 0) AS lift
FROM sets s
WHERE s.mask > 0 AND s.bookings >= 0.01 * (SELECT count(*) FROM hotel_booking)
  AND NOT EXISTS (SELECT 1 FROM sets p WHERE p.mask & s.mask = p.mask AND p.mask < s.mask AND p.rate >= s.rate
                    AND (p.mask & 1 = 0 OR p.market_segment_type = s.market_segment_type) AND (p.mask & 2 = 0 OR p.country = s.country)
                    AND (p.mask & 4 = 0 OR p.lead_band = s.lead_band) AND (p.mask & 8 = 0 OR p.nights = s.nights))
