SELECT
    customer_email,
    (row_number() OVER (PARTITION BY customer_email ORDER BY count(*) DESC, row_no DESC))::INTEGER AS recommendation_no,
    row_no,
    count(*) AS matched_searches
FROM tidy_searches
JOIN search_matches USING (search_id)
WHERE customer_email IS NOT NULL
    AND coalesce(property_purpose, locality, house_type, bhk::VARCHAR, property_age::VARCHAR) IS NOT NULL
GROUP BY customer_email, row_no
QUALIFY recommendation_no <= 10
