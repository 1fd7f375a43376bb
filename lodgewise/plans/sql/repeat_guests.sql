-- Per trimmed lower-case loyalty tier: guests (ids with a completed stay that has a check-in date),
-- those with two or more such stays, and those with two stays at most 365 days apart, found by
-- comparing every pair of a guest's stays; shares are percentages of guests rounded half up.
WITH s AS (
  SELECT row_number() OVER () AS rid, customer_id, check_in_date
  FROM bookings
  WHERE status = 'completed' AND customer_id IS NOT NULL AND check_in_date IS NOT NULL),
g AS (SELECT customer_id, count(*) AS stays FROM s GROUP BY customer_id),
w AS (
  SELECT DISTINCT a.customer_id
  FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.rid < b.rid
  WHERE abs(a.check_in_date - b.check_in_date) <= 365),
t AS (SELECT DISTINCT customer_id, lower(trim(loyalty_tier)) AS loyalty_tier FROM customers),
k AS (
  SELECT t.loyalty_tier, count(*) AS guests, count(*) FILTER (WHERE g.stays >= 2) AS back,
         count(w.customer_id) AS within
  FROM t JOIN g USING (customer_id) LEFT JOIN w USING (customer_id)
  GROUP BY t.loyalty_tier)
SELECT loyalty_tier, CAST(guests AS BIGINT) AS guests, CAST(back AS BIGINT) AS returning_guests,
       CAST(within AS BIGINT) AS returned_within_year,
       CAST((2 * CAST(back AS HUGEINT) * 10000 + guests) // (2 * guests) AS DECIMAL(38,0)) * 0.01
           AS returning_pct,
       CAST((2 * CAST(within AS HUGEINT) * 10000 + guests) // (2 * guests) AS DECIMAL(38,0)) * 0.01
           AS within_year_pct
FROM k
ORDER BY loyalty_tier NULLS LAST
