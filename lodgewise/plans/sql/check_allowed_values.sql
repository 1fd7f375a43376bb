-- Tiers, property types and statuses outside their allowed lists (NULL passes).
SELECT 'customers' AS table_name, customer_id AS record_key, 'loyalty_tier' AS column_name, loyalty_tier AS bad_value
FROM customers WHERE loyalty_tier NOT IN ('none', 'bronze', 'silver', 'gold', 'platinum')
UNION ALL
SELECT 'lodgings', property_id, 'property_type', property_type
FROM lodgings WHERE property_type NOT IN ('hotel', 'b&b', 'vacation_rental', 'hostel', 'resort')
UNION ALL
SELECT 'bookings', booking_id, 'status', status
FROM bookings WHERE status NOT IN ('confirmed', 'cancelled', 'completed')
