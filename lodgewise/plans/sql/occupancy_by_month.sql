-- Nights sold per property and month, counting each night of a completed stay in its own month.
WITH s AS (
  SELECT row_number() OVER () AS rid, property_id, check_in_date, check_out_date
  FROM bookings
  WHERE status = 'completed' AND check_out_date > check_in_date),
d AS (
  SELECT rid, property_id,
         unnest(generate_series(check_in_date::TIMESTAMP, (check_out_date - 1)::TIMESTAMP, INTERVAL 1 DAY)) AS night
  FROM s),
m AS (
  SELECT property_id, strftime(night, '%Y-%m') AS month, count(DISTINCT rid) AS stays, count(*) AS nights
  FROM d GROUP BY 1, 2),
j AS (
  SELECT p.property_id, p.property_name, m.month, m.stays, m.nights,
         CASE WHEN p.capacity > 0
              THEN CAST(p.capacity AS BIGINT) * day(last_day(CAST(m.month || '-01' AS DATE))) END AS cap
  FROM lodgings p JOIN m ON m.property_id = p.property_id)
SELECT property_id, property_name, month, CAST(stays AS BIGINT) AS stays, CAST(nights AS BIGINT) AS nights_sold,
       CAST(cap AS BIGINT) AS capacity_nights,
       CAST((2 * CAST(nights AS HUGEINT) * 10000 + cap) // (2 * cap) AS DECIMAL(38,0)) * 0.01 AS occupancy_pct
FROM j
ORDER BY property_id, month
