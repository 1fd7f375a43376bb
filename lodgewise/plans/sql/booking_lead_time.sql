-- Lead time (check-in minus booking date, in days) per trimmed lower-case property type, check-in month
-- and status, completed and cancelled only; median and 90th percentile by nearest rank.
-- The mean rounds half away from zero in integers: sign(u) * ((2|u| + n) // 2n).
WITH b AS (
  SELECT lower(trim(p.property_type)) AS property_type, strftime(b.check_in_date, '%Y-%m') AS month, b.status,
         CAST(b.check_in_date - b.booking_date AS BIGINT) AS lead
  FROM bookings b JOIN lodgings p ON p.property_id = b.property_id
  WHERE b.status IN ('completed', 'cancelled') AND b.booking_date IS NOT NULL AND b.check_in_date IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY property_type, month, status ORDER BY lead) AS pos,
         count(*) OVER (PARTITION BY property_type, month, status) AS n
  FROM b)
SELECT property_type, month, status, CAST(count(*) AS BIGINT) AS bookings,
       CAST(sign(sum(lead)) * ((2 * abs(CAST(sum(lead) AS HUGEINT) * 100) + count(*)) // (2 * count(*)))
            AS DECIMAL(38,0)) * 0.01 AS avg_lead_days,
       CAST(min(lead) AS INTEGER) AS min_lead_days,
       CAST(min(lead) FILTER (WHERE pos = ceil(n * 0.5)) AS INTEGER) AS median_lead_days,
       CAST(min(lead) FILTER (WHERE pos = ceil(n * 0.9)) AS INTEGER) AS p90_lead_days,
       CAST(max(lead) AS INTEGER) AS max_lead_days
FROM r
GROUP BY property_type, month, status
ORDER BY property_type NULLS LAST, month, status
