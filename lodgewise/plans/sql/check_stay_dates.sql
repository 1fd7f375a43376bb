-- Bookings whose check-out is on or before check-in.
SELECT booking_id, check_in_date, check_out_date, CAST(check_out_date - check_in_date AS INTEGER) AS nights
FROM bookings
WHERE check_out_date <= check_in_date
