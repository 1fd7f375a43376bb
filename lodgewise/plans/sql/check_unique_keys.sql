-- Key values held by more than one row, per table.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS record_key,
       CAST(count(*) AS BIGINT) AS occurrences
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'lodgings', 'property_id', property_id, CAST(count(*) AS BIGINT)
FROM lodgings WHERE property_id IS NOT NULL GROUP BY property_id HAVING count(*) > 1
UNION ALL
SELECT 'bookings', 'booking_id', booking_id, CAST(count(*) AS BIGINT)
FROM bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
