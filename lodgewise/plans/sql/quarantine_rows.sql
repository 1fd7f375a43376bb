-- Each staged row with the sorted reasons it is held back for; accepted when there are none.
WITH conflicts AS (
  SELECT batch_id, booking_id
  FROM (SELECT DISTINCT batch_id, booking_id, status, revenue FROM booking_updates WHERE booking_id IS NOT NULL)
  GROUP BY batch_id, booking_id HAVING count(*) > 1),
r AS (
  SELECT u.batch_id, u.booking_id, list_sort(list_filter([
      CASE WHEN u.booking_id IS NULL THEN 'not_null:booking_id' END,
      CASE WHEN u.property_id IS NULL THEN 'not_null:property_id' END,
      CASE WHEN u.customer_id IS NULL THEN 'not_null:customer_id' END,
      CASE WHEN u.booking_date IS NULL THEN 'not_null:booking_date' END,
      CASE WHEN u.check_in_date IS NULL THEN 'not_null:check_in_date' END,
      CASE WHEN u.check_out_date IS NULL THEN 'not_null:check_out_date' END,
      CASE WHEN u.status IS NULL THEN 'not_null:status' END,
      CASE WHEN u.revenue IS NULL THEN 'not_null:revenue' END,
      CASE WHEN u.status NOT IN ('confirmed', 'cancelled', 'completed') THEN 'allowed:status' END,
      CASE WHEN u.revenue < 0 THEN 'range:revenue' END,
      CASE WHEN u.check_out_date <= u.check_in_date THEN 'stay_dates' END,
      CASE WHEN length(rtrim(u.booking_id, ' ')) > 20 THEN 'length:booking_id' END,
      CASE WHEN length(rtrim(u.property_id, ' ')) > 20 THEN 'length:property_id' END,
      CASE WHEN length(rtrim(u.customer_id, ' ')) > 20 THEN 'length:customer_id' END,
      CASE WHEN length(rtrim(u.status, ' ')) > 20 THEN 'length:status' END,
      CASE WHEN u.property_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM lodgings p WHERE p.property_id = u.property_id)
           THEN 'reference:property_id' END,
      CASE WHEN u.customer_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = u.customer_id)
           THEN 'reference:customer_id' END,
      CASE WHEN EXISTS (SELECT 1 FROM conflicts k WHERE k.batch_id = u.batch_id AND k.booking_id = u.booking_id)
           THEN 'conflict' END], lambda x: x IS NOT NULL)) AS reasons
  FROM booking_updates u)
SELECT batch_id, booking_id, len(reasons) = 0 AS accepted, reasons FROM r
