-- Per day of sending: batches, rows, re-sent batches (rows, as a multiset, equal to those of a batch
-- sent before, or at the same time with a lower id) and late batches (sent after a batch with a higher
-- id that is not a re-send).
WITH b AS (
  SELECT batch_id, min(sent_at) AS sent_at, count(*) AS n,
         list_sort(list(to_json(struct_pack(booking_id, property_id, customer_id, booking_date, check_in_date,
                                            check_out_date, status, revenue)))) AS content
  FROM booking_updates WHERE batch_id IS NOT NULL GROUP BY batch_id),
r AS (
  SELECT b.*,
         EXISTS (SELECT 1 FROM b c WHERE c.content = b.content AND c.batch_id <> b.batch_id
                 AND (c.sent_at < b.sent_at OR (c.sent_at = b.sent_at AND c.batch_id < b.batch_id))) AS resent
  FROM b),
f AS (
  SELECT r.*,
         EXISTS (SELECT 1 FROM r c WHERE c.batch_id > r.batch_id AND c.sent_at < r.sent_at AND NOT c.resent) AS late
  FROM r)
SELECT CAST(sent_at AS DATE) AS sent_day, CAST(count(*) AS BIGINT) AS batches, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_batches,
       CAST(coalesce(sum(n) FILTER (WHERE late), 0) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE resent) AS BIGINT) AS resent_batches,
       CAST(coalesce(sum(n) FILTER (WHERE resent), 0) AS BIGINT) AS resent_rows
FROM f
GROUP BY 1
ORDER BY 1
