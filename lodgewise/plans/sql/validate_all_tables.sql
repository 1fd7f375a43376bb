-- Every finding of every declared rule over customers, lodgings and bookings.
SELECT table_name, record_key, 'not_null' AS rule, column_name FROM (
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
) AS check_not_null
UNION ALL
SELECT table_name, record_key, 'unique', column_name FROM (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS record_key,
           CAST(count(*) AS BIGINT) AS occurrences
    FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
    UNION ALL
    SELECT 'lodgings', 'property_id', property_id, CAST(count(*) AS BIGINT)
    FROM lodgings WHERE property_id IS NOT NULL GROUP BY property_id HAVING count(*) > 1
    UNION ALL
    SELECT 'bookings', 'booking_id', booking_id, CAST(count(*) AS BIGINT)
    FROM bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
) AS check_unique_keys
UNION ALL
SELECT 'customers', email, 'unique', 'email' FROM (
    SELECT email, CAST(count(*) AS BIGINT) AS occurrences, list_sort(list(customer_id)) AS customer_ids
    FROM customers
    WHERE email IS NOT NULL
    GROUP BY email
    HAVING count(*) > 1
) AS check_unique_emails
UNION ALL
SELECT 'bookings', booking_id, 'reference', column_name FROM (
    SELECT b.booking_id, 'property_id' AS column_name, b.property_id AS missing_value
    FROM bookings b
    WHERE b.property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lodgings p WHERE p.property_id = b.property_id)
    UNION ALL
    SELECT b.booking_id, 'customer_id', b.customer_id
    FROM bookings b
    WHERE b.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
) AS check_booking_references
UNION ALL
SELECT table_name, record_key, 'allowed', column_name FROM (
    SELECT 'customers' AS table_name, customer_id AS record_key, 'loyalty_tier' AS column_name, loyalty_tier AS bad_value
    FROM customers WHERE loyalty_tier NOT IN ('none', 'bronze', 'silver', 'gold', 'platinum')
    UNION ALL
    SELECT 'lodgings', property_id, 'property_type', property_type
    FROM lodgings WHERE property_type NOT IN ('hotel', 'b&b', 'vacation_rental', 'hostel', 'resort')
    UNION ALL
    SELECT 'bookings', booking_id, 'status', status
    FROM bookings WHERE status NOT IN ('confirmed', 'cancelled', 'completed')
) AS check_allowed_values
UNION ALL
SELECT table_name, record_key, 'range', column_name FROM (
    SELECT 'lodgings' AS table_name, property_id AS record_key, 'capacity' AS column_name,
           CAST(capacity AS VARCHAR) AS bad_value
    FROM lodgings WHERE capacity <= 0
    UNION ALL
    SELECT 'lodgings', property_id, 'star_rating', CAST(star_rating AS VARCHAR)
    FROM lodgings WHERE star_rating < 1 OR star_rating > 5
    UNION ALL
    SELECT 'bookings', booking_id, 'revenue', CAST(revenue AS VARCHAR)
    FROM bookings WHERE revenue < 0
) AS check_ranges
UNION ALL
SELECT 'bookings', booking_id, 'stay_dates', 'check_out_date' FROM (
    SELECT booking_id, check_in_date, check_out_date, CAST(check_out_date - check_in_date AS INTEGER) AS nights
    FROM bookings
    WHERE check_out_date <= check_in_date
) AS check_stay_dates
UNION ALL
SELECT table_name, record_key, 'length', column_name FROM (
    WITH v AS (
      SELECT 'customers' AS table_name, customer_id AS record_key, x.column_name, x.value, x.lim
      FROM customers, (SELECT unnest([
          {'column_name': 'customer_id', 'value': customer_id, 'lim': 20},
          {'column_name': 'first_name', 'value': first_name, 'lim': 100},
          {'column_name': 'last_name', 'value': last_name, 'lim': 100},
          {'column_name': 'email', 'value': email, 'lim': 200},
          {'column_name': 'phone', 'value': phone, 'lim': 30},
          {'column_name': 'country', 'value': country, 'lim': 60},
          {'column_name': 'loyalty_tier', 'value': loyalty_tier, 'lim': 20}], recursive := true)) x
      UNION ALL
      SELECT 'lodgings', property_id, x.column_name, x.value, x.lim
      FROM lodgings, (SELECT unnest([
          {'column_name': 'property_id', 'value': property_id, 'lim': 20},
          {'column_name': 'property_name', 'value': property_name, 'lim': 200},
          {'column_name': 'location', 'value': location, 'lim': 200},
          {'column_name': 'property_type', 'value': property_type, 'lim': 30}], recursive := true)) x
      UNION ALL
      SELECT 'bookings', booking_id, x.column_name, x.value, x.lim
      FROM bookings, (SELECT unnest([
          {'column_name': 'booking_id', 'value': booking_id, 'lim': 20},
          {'column_name': 'property_id', 'value': property_id, 'lim': 20},
          {'column_name': 'customer_id', 'value': customer_id, 'lim': 20},
          {'column_name': 'status', 'value': status, 'lim': 20}], recursive := true)) x)
    SELECT table_name, record_key, column_name, CAST(length(rtrim(value, ' ')) AS INTEGER) AS length
    FROM v
    WHERE length(rtrim(value, ' ')) > lim
) AS check_lengths
