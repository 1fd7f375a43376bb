-- One row per partner booking with property and guest names, nights and normalised status.
SELECT b.booking_id, p.property_name, g.full_name AS customer_name, b.booking_date,
       b.check_in, b.check_out, CAST(b.check_out - b.check_in AS INTEGER) AS nights,
       CASE WHEN b.status = 'canceled' THEN 'cancelled' ELSE b.status END AS status,
       b.revenue
FROM partner_bookings b
JOIN lodgings p ON p.property_id = b.property_id
JOIN partner_guests g ON g.customer_id = b.customer_id
ORDER BY b.booking_date DESC NULLS FIRST, b.booking_id
