-- The bookings rows with their check-in month.
SELECT *, strftime(check_in_date, '%Y-%m') AS check_in_month FROM bookings
