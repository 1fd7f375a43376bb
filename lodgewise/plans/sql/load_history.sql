-- Per month of loading: loads, staged rows, distinct non-NULL booking ids, and loads whose rows (as a
-- multiset) equal those of a load made before them, or at the same time with a lower id.
WITH b AS (
  SELECT batch_id, min(loaded_at) AS loaded_at, count(*) AS n,
         list_sort(list(to_json(struct_pack(booking_id, property_id, customer_id, booking_date, check_in_date,
                                            check_out_date, status, revenue)))) AS content
  FROM load_audit WHERE batch_id IS NOT NULL GROUP BY batch_id),
r AS (
  SELECT b.*,
         EXISTS (SELECT 1 FROM b c WHERE c.content = b.content AND c.batch_id <> b.batch_id
                 AND (c.loaded_at < b.loaded_at OR (c.loaded_at = b.loaded_at AND c.batch_id < b.batch_id)))
             AS repeated
  FROM b),
m AS (
  SELECT strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS loads, sum(n) AS rows,
         count(*) FILTER (WHERE repeated) AS repeated_loads, coalesce(sum(n) FILTER (WHERE repeated), 0) AS repeated_rows
  FROM r GROUP BY 1),
k AS (
  SELECT strftime(b.loaded_at, '%Y-%m') AS load_month, count(DISTINCT a.booking_id) AS bookings
  FROM load_audit a JOIN b USING (batch_id)
  GROUP BY 1)
SELECT m.load_month, CAST(loads AS BIGINT) AS loads, CAST(rows AS BIGINT) AS rows,
       CAST(coalesce(bookings, 0) AS BIGINT) AS bookings,
       CAST(repeated_loads AS BIGINT) AS repeated_loads, CAST(repeated_rows AS BIGINT) AS repeated_rows
FROM m LEFT JOIN k USING (load_month)
ORDER BY load_month
