-- Partner guests in the canonical customer columns; missing columns are NULL.
SELECT customer_id, full_name, CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name,
       CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS phone, nationality AS country,
       CAST(NULL AS VARCHAR) AS loyalty_tier
FROM partner_guests
