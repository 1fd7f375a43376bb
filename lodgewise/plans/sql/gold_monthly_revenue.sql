-- Dashboard form of the monthly revenue report.
SELECT strftime(check_in_date, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS completed_bookings,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sign(sum(revenue)) * ((2 * abs(CAST(sum(revenue) * 100 AS HUGEINT)) + count(revenue))
            // (2 * count(revenue))) AS DECIMAL(38,0)) * 0.01 AS avg_booking_value
FROM bookings
WHERE status = 'completed'
GROUP BY month
ORDER BY month
