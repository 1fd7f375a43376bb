-- Count, revenue and mean revenue (6 dp) per partner status, 'canceled' read as 'cancelled'.
SELECT CASE WHEN status = 'canceled' THEN 'cancelled' ELSE status END AS status,
       CAST(count(*) AS BIGINT) AS booking_count,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sign(sum(revenue)) * ((2 * abs(CAST(sum(revenue) * 100 AS HUGEINT)) * 10000 + count(revenue))
            // (2 * count(revenue))) AS DECIMAL(38,0)) * 0.000001 AS avg_revenue
FROM partner_bookings
GROUP BY 1
ORDER BY status NULLS LAST
