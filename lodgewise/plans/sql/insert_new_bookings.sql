-- Staged rows whose key is NULL or held by no stored booking.
SELECT batch_id, booking_id, property_id, customer_id, booking_date, check_in_date, check_out_date, status, revenue
FROM booking_updates u
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = u.booking_id)
