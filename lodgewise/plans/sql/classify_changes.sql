-- Each staged row labelled new (key NULL or not stored), changed (some stored row differs in
-- status or revenue, NULL never differing) or unchanged.
SELECT u.batch_id, u.booking_id, u.status, u.revenue,
       CASE WHEN NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = u.booking_id) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = u.booking_id
                         AND coalesce(b.status <> u.status OR b.revenue <> u.revenue, false)) THEN 'changed'
            ELSE 'unchanged' END AS change
FROM booking_updates u
