-- Stored status, revenue and stamps of every booking named in the change batches.
SELECT booking_id, status, revenue, created_at, updated_at
FROM bookings
WHERE booking_id IN (SELECT booking_id FROM booking_updates WHERE booking_id IS NOT NULL)
