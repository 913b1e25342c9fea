WITH h AS (SELECT count(*) AS n FROM hotel_booking),
     c AS (SELECT count(*) AS n FROM customer_reservations),
     hl AS (UNPIVOT (SELECT * REPLACE (CAST(landed_at AS VARCHAR) AS landed_at) FROM hotel_booking)
            ON COLUMNS(*) INTO NAME column_name VALUE value),
     cl AS (UNPIVOT (SELECT * REPLACE (CAST(landed_at AS VARCHAR) AS landed_at) FROM customer_reservations)
            ON COLUMNS(*) INTO NAME column_name VALUE value),
     hd AS (SELECT column_name, count(DISTINCT value) AS d, count(*) AS nn,
                   count(*) FILTER (WHERE value = '' AND column_name <> 'landed_at') AS e
            FROM hl GROUP BY 1),
     cd AS (SELECT column_name, count(DISTINCT value) AS d, count(*) AS nn,
                   count(*) FILTER (WHERE value = '' AND column_name <> 'landed_at') AS e
            FROM cl GROUP BY 1),
     hn AS (SELECT unnest(['hotel', 'booking_status', 'lead_time', 'arrival_year', 'arrival_month',
                           'arrival_date_week_number', 'arrival_date_day_of_month', 'stays_in_weekend_nights',
                           'stays_in_week_nights', 'market_segment_type', 'country', 'avg_price_per_room',
                           'email', 'source_file', 'landed_at']) AS column_name),
     cn AS (SELECT unnest(['Booking_ID', 'stays_in_weekend_nights', 'stays_in_week_nights', 'lead_time',
                           'arrival_year', 'arrival_month', 'arrival_date', 'market_segment_type',
                           'avg_price_per_room', 'booking_status', 'source_file', 'landed_at']) AS column_name)
SELECT 'hotel_booking' AS table_name, hn.column_name, h.n AS rows,
       h.n - coalesce(hd.nn, 0) AS null_cells, coalesce(hd.e, 0) AS empty_cells,
       coalesce(hd.d, 0) AS distinct_values
FROM hn CROSS JOIN h LEFT JOIN hd USING (column_name)
UNION ALL
SELECT 'customer_reservations', cn.column_name, c.n,
       c.n - coalesce(cd.nn, 0), coalesce(cd.e, 0), coalesce(cd.d, 0)
FROM cn CROSS JOIN c LEFT JOIN cd USING (column_name)
