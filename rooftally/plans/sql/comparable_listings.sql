SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY abs(l.square_feet - r.square_feet), row_no)::INTEGER
        AS comparable_no,
    row_no,
    abs(l.square_feet - r.square_feet) AS area_gap,
    price
FROM tidy_requests AS r
JOIN tidy_listings AS l USING (property_purpose, locality, house_type, bhk)
JOIN offers USING (row_no)
WHERE r.square_feet > 0 AND unit_price IS NOT NULL
QUALIFY comparable_no <= 5
