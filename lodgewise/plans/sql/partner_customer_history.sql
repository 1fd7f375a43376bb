-- Per partner guest: bookings, completed, cancelled in either spelling, and revenue.
SELECT g.customer_id, g.full_name, g.nationality,
       CAST(count(b.customer_id) AS BIGINT) AS total_bookings,
       CAST(count(b.customer_id) FILTER (WHERE b.status = 'completed') AS BIGINT) AS completed,
       CAST(count(b.customer_id) FILTER (WHERE b.status IN ('canceled', 'cancelled')) AS BIGINT) AS canceled,
       CAST(coalesce(sum(b.revenue), 0) AS DECIMAL(22,2)) AS lifetime_revenue
FROM partner_guests g
LEFT JOIN partner_bookings b ON b.customer_id = g.customer_id
GROUP BY g.customer_id, g.full_name, g.nationality
ORDER BY lifetime_revenue DESC NULLS FIRST, g.customer_id, g.full_name NULLS LAST, g.nationality NULLS LAST
