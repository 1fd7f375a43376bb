-- Text longer than its declared limit, in code points, after removing trailing spaces.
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
