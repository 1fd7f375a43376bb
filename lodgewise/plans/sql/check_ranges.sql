-- Non-positive capacity, star rating outside 1-5, negative revenue; value as text at its scale.
SELECT 'lodgings' AS table_name, property_id AS record_key, 'capacity' AS column_name,
       CAST(capacity AS VARCHAR) AS bad_value
FROM lodgings WHERE capacity <= 0
UNION ALL
SELECT 'lodgings', property_id, 'star_rating', CAST(star_rating AS VARCHAR)
FROM lodgings WHERE star_rating < 1 OR star_rating > 5
UNION ALL
SELECT 'bookings', booking_id, 'revenue', CAST(revenue AS VARCHAR)
FROM bookings WHERE revenue < 0
