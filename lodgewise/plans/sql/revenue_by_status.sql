-- Count, revenue and mean revenue (6 dp) for every status spelling present.
SELECT status, CAST(count(*) AS BIGINT) AS booking_count,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sign(sum(revenue)) * ((2 * abs(CAST(sum(revenue) * 100 AS HUGEINT)) * 10000 + count(revenue))
            // (2 * count(revenue))) AS DECIMAL(38,0)) * 0.000001 AS avg_revenue
FROM bookings
GROUP BY status
ORDER BY status NULLS LAST
