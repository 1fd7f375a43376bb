-- Completed bookings, revenue and mean value (2 dp) per check-in month.
SELECT strftime(check_in_date, '%Y-%m') AS stay_month,
       CAST(count(*) AS BIGINT) AS completed_bookings,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(sign(sum(revenue)) * ((2 * abs(CAST(sum(revenue) * 100 AS HUGEINT)) + count(revenue))
            // (2 * count(revenue))) AS DECIMAL(38,0)) * 0.01 AS avg_booking_value
FROM bookings
WHERE status = 'completed'
GROUP BY stay_month
ORDER BY stay_month
