-- Bookings whose property or customer id matches no stored key exactly.
SELECT b.booking_id, 'property_id' AS column_name, b.property_id AS missing_value
FROM bookings b
WHERE b.property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lodgings p WHERE p.property_id = b.property_id)
UNION ALL
SELECT b.booking_id, 'customer_id', b.customer_id
FROM bookings b
WHERE b.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
