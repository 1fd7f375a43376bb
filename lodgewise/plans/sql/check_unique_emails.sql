-- Emails on more than one customers row, with the sorted customer ids holding them.
SELECT email, CAST(count(*) AS BIGINT) AS occurrences, list_sort(list(customer_id)) AS customer_ids
FROM customers
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
