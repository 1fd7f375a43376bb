-- Every rule finding over the normalised partner feed.
WITH n AS (
  SELECT booking_id, property_id, customer_id, booking_date, check_in AS check_in_date,
         check_out AS check_out_date,
         CASE WHEN status = 'canceled' THEN 'cancelled' ELSE status END AS status, revenue
  FROM partner_bookings),
cols AS (
  SELECT n.booking_id, x.column_name, x.is_null, x.text
  FROM n, (SELECT unnest([
      {'column_name': 'booking_id', 'is_null': booking_id IS NULL, 'text': booking_id},
      {'column_name': 'property_id', 'is_null': property_id IS NULL, 'text': property_id},
      {'column_name': 'customer_id', 'is_null': customer_id IS NULL, 'text': customer_id},
      {'column_name': 'booking_date', 'is_null': booking_date IS NULL, 'text': NULL},
      {'column_name': 'check_in_date', 'is_null': check_in_date IS NULL, 'text': NULL},
      {'column_name': 'check_out_date', 'is_null': check_out_date IS NULL, 'text': NULL},
      {'column_name': 'status', 'is_null': status IS NULL, 'text': status},
      {'column_name': 'revenue', 'is_null': revenue IS NULL, 'text': NULL}], recursive := true)) x)
SELECT booking_id, 'not_null' AS rule, column_name FROM cols WHERE is_null
UNION ALL
SELECT booking_id, 'unique', 'booking_id' FROM n WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
UNION ALL
SELECT booking_id, 'allowed', 'status' FROM n WHERE status NOT IN ('confirmed', 'cancelled', 'completed')
UNION ALL
SELECT booking_id, 'range', 'revenue' FROM n WHERE revenue < 0
UNION ALL
SELECT booking_id, 'stay_dates', 'check_out_date' FROM n WHERE check_out_date <= check_in_date
UNION ALL
SELECT booking_id, 'reference', 'property_id' FROM n
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lodgings p WHERE p.property_id = n.property_id)
UNION ALL
SELECT booking_id, 'reference', 'customer_id' FROM n
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partner_guests g WHERE g.customer_id = n.customer_id)
UNION ALL
SELECT booking_id, 'length', column_name FROM cols WHERE length(rtrim(text, ' ')) > 20
