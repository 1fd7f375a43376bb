-- Partner bookings renamed to the canonical columns, 'canceled' spelled 'cancelled'.
SELECT booking_id, property_id, customer_id, booking_date, check_in AS check_in_date,
       check_out AS check_out_date,
       CASE WHEN status = 'canceled' THEN 'cancelled' ELSE status END AS status, revenue
FROM partner_bookings
