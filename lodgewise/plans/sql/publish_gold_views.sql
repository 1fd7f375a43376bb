-- The number of rows each dashboard view returns over the current tables.
SELECT 'vw_property_revenue_report' AS view_name, CAST(count(DISTINCT p.property_id) AS BIGINT) AS row_count
FROM lodgings p JOIN bookings b ON b.property_id = p.property_id AND b.status = 'completed'
UNION ALL
SELECT 'vw_executive_summary', CAST(1 AS BIGINT)
UNION ALL
SELECT 'vw_monthly_revenue', CAST(count(DISTINCT strftime(check_in_date, '%Y-%m')) AS BIGINT)
FROM bookings WHERE status = 'completed'
UNION ALL
SELECT 'vw_top_customers', CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT c.customer_id, c.first_name, c.last_name, c.loyalty_tier, c.country
      FROM customers c JOIN bookings b ON b.customer_id = c.customer_id AND b.status = 'completed')
