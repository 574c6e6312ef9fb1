SELECT
    property_purpose,
    locality,
    count(row_no) AS listing_count,
    count(search_id) AS search_count,
    count(DISTINCT customer_email) AS customer_count,
    count(*) FILTER (match_count = 0) AS empty_searches,
    search_count / nullif(listing_count, 0) AS searches_per_listing
FROM (
    SELECT * FROM tidy_listings
    UNION ALL BY NAME
    SELECT * FROM tidy_searches JOIN search_answers USING (search_id)
)
WHERE property_purpose IS NOT NULL AND locality IS NOT NULL
GROUP BY property_purpose, locality
