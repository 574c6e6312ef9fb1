WITH sets AS (
    SELECT property_purpose, locality, house_type, bhk, property_age, count(*) AS search_count
    FROM tidy_searches
    GROUP BY ALL
)
SELECT
    row_no,
    property_purpose,
    locality,
    house_type,
    bhk,
    property_age,
    row_number() OVER (results ORDER BY row_no) AS result_no,
    count(*) OVER results AS match_count,
    search_count
FROM tidy_listings
JOIN sets USING (property_purpose, locality, house_type, bhk, property_age)
WINDOW results AS (PARTITION BY property_purpose, locality, house_type, bhk, property_age)
