-- Each search once, with tidy criteria and email.
SELECT DISTINCT * REPLACE (
    nullif(lower(trim(customer_email, E' \t\n\x0B\f\r')), '') AS customer_email,
    nullif(lower(trim(property_purpose, E' \t\n\x0B\f\r')), '') AS property_purpose,
    nullif(lower(trim(locality, E' \t\n\x0B\f\r')), '') AS locality,
    nullif(lower(trim(house_type, E' \t\n\x0B\f\r')), '') AS house_type
)
FROM customer_searches
