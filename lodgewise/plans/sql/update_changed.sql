-- Stored rows each batch would change, leaving out keys staged with differing values in the batch.
WITH v AS (
  SELECT DISTINCT batch_id, booking_id, status, revenue FROM booking_updates WHERE booking_id IS NOT NULL),
single AS (
  SELECT * FROM v QUALIFY count(*) OVER (PARTITION BY batch_id, booking_id) = 1)
SELECT s.batch_id, s.booking_id, b.status AS old_status, b.revenue AS old_revenue, s.status, s.revenue
FROM single s
JOIN bookings b ON b.booking_id = s.booking_id
WHERE coalesce(b.status <> s.status OR b.revenue <> s.revenue, false)
