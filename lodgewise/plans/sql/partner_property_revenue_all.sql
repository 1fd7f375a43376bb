-- Every property, zero-filled, over completed partner bookings: count, revenue, mean (6 dp).
SELECT p.property_id, p.property_name, p.property_type, p.location,
       CAST(count(b.property_id) AS BIGINT) AS completed_bookings,
       CAST(coalesce(sum(b.revenue), 0) AS DECIMAL(22,2)) AS total_revenue,
       coalesce(CAST(sign(sum(b.revenue)) * ((2 * abs(CAST(sum(b.revenue) * 100 AS HUGEINT)) * 10000 + count(b.revenue))
            // (2 * nullif(count(b.revenue), 0))) AS DECIMAL(38,0)) * 0.000001, 0) AS avg_revenue_per_booking
FROM lodgings p
LEFT JOIN partner_bookings b ON b.property_id = p.property_id AND b.status = 'completed'
GROUP BY p.property_id, p.property_name, p.property_type, p.location
ORDER BY total_revenue DESC NULLS FIRST, p.property_id
