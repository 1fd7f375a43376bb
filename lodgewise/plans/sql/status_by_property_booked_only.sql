-- Count and revenue per property name and status; an unbooked property counts 0.
SELECT p.property_name, b.status,
       CAST(count(b.property_id) AS BIGINT) AS booking_count,
       CAST(coalesce(sum(b.revenue), 0) AS DECIMAL(22,2)) AS status_revenue
FROM lodgings p
LEFT JOIN bookings b ON b.property_id = p.property_id
GROUP BY p.property_name, b.status
ORDER BY p.property_name, b.status NULLS LAST
