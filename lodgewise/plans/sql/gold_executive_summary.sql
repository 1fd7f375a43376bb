-- One row: status counts, realised and pipeline revenue, cancelled percentage.
SELECT CAST(count(*) AS BIGINT) AS total_bookings,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_bookings,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_bookings,
       CAST(count(*) FILTER (WHERE status = 'confirmed') AS BIGINT) AS confirmed_bookings,
       CAST(coalesce(sum(revenue) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(22,2)) AS realised_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE status = 'confirmed'), 0) AS DECIMAL(22,2)) AS pipeline_revenue,
       CAST((2 * CAST(count(*) FILTER (WHERE status = 'cancelled') AS HUGEINT) * 10000 + count(*))
            // (2 * nullif(count(*), 0)) AS DECIMAL(38,0)) * 0.01 AS cancellation_rate_pct
FROM bookings
