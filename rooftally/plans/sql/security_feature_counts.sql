WITH named AS (
    SELECT row_no, locality AS place, unnest(string_split(security, ',')) AS item FROM listings
    UNION ALL BY NAME
    SELECT submission_id, locality AS place, unnest(security) AS item FROM listing_submissions
)
SELECT
    coalesce(nullif(lower(trim(place, E' \t\n\x0B\f\r')), ''), 'unknown') AS locality,
    lower(trim(item, E' \t\n\x0B\f\r')) AS feature,
    count(DISTINCT row_no) AS listing_count,
    count(DISTINCT submission_id) AS submission_count
FROM named
WHERE feature != ''
GROUP BY locality, feature
