-- One row per row and required column holding NULL.
SELECT 'customers' AS table_name, customer_id AS record_key, c.column_name
FROM customers, (SELECT unnest([
    CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN first_name IS NULL THEN 'first_name' END,
    CASE WHEN last_name IS NULL THEN 'last_name' END, CASE WHEN email IS NULL THEN 'email' END]) AS column_name) c
WHERE c.column_name IS NOT NULL
UNION ALL
SELECT 'lodgings', property_id, c.column_name
FROM lodgings, (SELECT unnest([
    CASE WHEN property_id IS NULL THEN 'property_id' END, CASE WHEN property_name IS NULL THEN 'property_name' END,
    CASE WHEN location IS NULL THEN 'location' END, CASE WHEN property_type IS NULL THEN 'property_type' END,
    CASE WHEN capacity IS NULL THEN 'capacity' END]) AS column_name) c
WHERE c.column_name IS NOT NULL
UNION ALL
SELECT 'bookings', booking_id, c.column_name
FROM bookings, (SELECT unnest([
    CASE WHEN booking_id IS NULL THEN 'booking_id' END, CASE WHEN property_id IS NULL THEN 'property_id' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN booking_date IS NULL THEN 'booking_date' END,
    CASE WHEN check_in_date IS NULL THEN 'check_in_date' END, CASE WHEN check_out_date IS NULL THEN 'check_out_date' END,
    CASE WHEN status IS NULL THEN 'status' END, CASE WHEN revenue IS NULL THEN 'revenue' END]) AS column_name) c
WHERE c.column_name IS NOT NULL
