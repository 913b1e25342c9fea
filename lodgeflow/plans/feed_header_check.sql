WITH h AS (
  SELECT drop_id, feed,
         CASE feed
           WHEN 'hotel' THEN ['hotel', 'booking_status', 'lead_time', 'arrival_year', 'arrival_month',
                              'arrival_date_week_number', 'arrival_date_day_of_month', 'stays_in_weekend_nights',
                              'stays_in_week_nights', 'market_segment_type', 'country', 'avg_price_per_room', 'email']
           WHEN 'reservations' THEN ['Booking_ID', 'stays_in_weekend_nights', 'stays_in_week_nights', 'lead_time',
                                     'arrival_year', 'arrival_month', 'arrival_date', 'market_segment_type',
                                     'avg_price_per_room', 'booking_status']
           ELSE []::VARCHAR[] END AS expected,
         list_transform(
           regexp_extract_all(',' || regexp_replace(split_part(body, chr(10), 1), '\r$', ''),
                              ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda c: CASE WHEN c LIKE '"%"' AND length(c) >= 2
                     THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS got
  FROM feed_drops)
SELECT drop_id, feed,
       len(list_filter(expected, lambda x: NOT list_contains(got, x))) = 0
         AND len(list_filter(got, lambda x: NOT list_contains(expected, x))) = 0 AS header_ok,
       list_sort(list_distinct(list_filter(expected, lambda x: NOT list_contains(got, x)))) AS missing_columns,
       list_sort(list_distinct(list_filter(got, lambda x: NOT list_contains(expected, x)))) AS extra_columns
FROM h
