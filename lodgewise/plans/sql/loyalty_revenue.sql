-- Per trimmed lower-case loyalty tier and stored country: customers, their bookings, completed stays and
-- revenue, mean revenue per completed stay and cancelled share; each distinct (id, tier, country) once.
WITH people AS (
  SELECT DISTINCT customer_id, lower(trim(loyalty_tier)) AS loyalty_tier, country FROM customers),
per AS (
  SELECT customer_id, count(*) AS n,
         count(*) FILTER (WHERE status = 'completed') AS stays,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         sum(revenue) FILTER (WHERE status = 'completed') AS rev,
         count(revenue) FILTER (WHERE status = 'completed') AS revenues
  FROM bookings GROUP BY customer_id),
g AS (
  SELECT loyalty_tier, country, count(*) AS customers, coalesce(sum(n), 0) AS total,
         coalesce(sum(stays), 0) AS stays, coalesce(sum(rev), 0) AS rev, coalesce(sum(revenues), 0) AS revenues,
         coalesce(sum(cancelled), 0) AS cancelled
  FROM people LEFT JOIN per USING (customer_id)
  GROUP BY loyalty_tier, country)
SELECT loyalty_tier, country, CAST(customers AS BIGINT) AS customers, CAST(total AS BIGINT) AS total_bookings,
       CAST(stays AS BIGINT) AS completed_stays, CAST(rev AS DECIMAL(22,2)) AS completed_revenue,
       CAST(sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + revenues) // (2 * nullif(revenues, 0)))
            AS DECIMAL(38,0)) * 0.01 AS avg_revenue_per_stay,
       CAST(cancelled AS BIGINT) AS cancelled,
       CAST((2 * CAST(cancelled AS HUGEINT) * 10000 + total) // (2 * nullif(total, 0)) AS DECIMAL(38,0)) * 0.01
            AS cancellation_rate_pct
FROM g
ORDER BY completed_revenue DESC, loyalty_tier NULLS LAST, country NULLS LAST
