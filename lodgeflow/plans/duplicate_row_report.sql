SELECT 'hotel_booking' AS table_name, (SELECT count(*) FROM hotel_booking) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_booking)) AS distinct_rows,
       (SELECT count(*) FROM hotel_booking) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_booking))
           AS surplus_rows
UNION ALL
SELECT 'customer_reservations', (SELECT count(*) FROM customer_reservations),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_reservations)),
       (SELECT count(*) FROM customer_reservations)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_reservations))
