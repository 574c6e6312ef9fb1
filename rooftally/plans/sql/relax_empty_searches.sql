WITH tries AS (
    SELECT *, unnest(['property_purpose', 'locality', 'house_type', 'bhk', 'property_age']) AS dropped
    FROM tidy_searches
    ANTI JOIN search_matches USING (search_id)
)
SELECT search_id, dropped, count(*) AS match_count, min(row_no) AS first_row_no
FROM tries AS s
JOIN tidy_listings AS l
    ON (dropped = 'property_purpose' OR s.property_purpose IS NULL OR s.property_purpose = l.property_purpose)
    AND (dropped = 'locality' OR s.locality IS NULL OR s.locality = l.locality)
    AND (dropped = 'house_type' OR s.house_type IS NULL OR s.house_type = l.house_type)
    AND (dropped = 'bhk' OR s.bhk IS NULL OR s.bhk = l.bhk)
    AND (dropped = 'property_age' OR s.property_age IS NULL OR s.property_age = l.property_age)
GROUP BY search_id, dropped
