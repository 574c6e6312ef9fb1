-- Every pair of a search and a listing that meets its criteria, with the listing's place among the results.
SELECT s.search_id, l.row_no, row_number() OVER (PARTITION BY s.search_id ORDER BY l.row_no) AS place
FROM tidy_searches AS s
JOIN tidy_listings AS l
    ON (s.property_purpose IS NULL OR s.property_purpose = l.property_purpose)
    AND (s.locality IS NULL OR s.locality = l.locality)
    AND (s.house_type IS NULL OR s.house_type = l.house_type)
    AND (s.bhk IS NULL OR s.bhk = l.bhk)
    AND (s.property_age IS NULL OR s.property_age = l.property_age)
