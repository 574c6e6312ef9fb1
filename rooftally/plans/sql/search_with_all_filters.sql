WITH usable AS (
    SELECT *
    FROM search_filters
    WHERE filter_key != 'hoa_fees' AND filter_key IN (SELECT column_name FROM listing_columns)
),
asked AS (
    SELECT
        search_id,
        count(filter_key)::INTEGER AS filter_count,
        max(filter_value) FILTER (filter_key = 'locality') AS wanted_locality
    FROM tidy_searches
    LEFT JOIN usable USING (search_id)
    GROUP BY search_id
),
candidates AS MATERIALIZED (
    SELECT search_id, row_no FROM asked JOIN tidy_listings ON wanted_locality IS NULL OR wanted_locality = locality
),
failures AS (
    SELECT search_id, c.row_no
    FROM candidates AS c
    JOIN usable USING (search_id)
    ANTI JOIN listing_values AS v ON v.row_no = c.row_no AND column_name = filter_key AND tidy = filter_value
)
SELECT search_id, filter_count, count(row_no) AS match_count, coalesce(min(row_no, 10), []) AS first_matches
FROM asked
LEFT JOIN (SELECT * FROM candidates ANTI JOIN failures USING (search_id, row_no)) USING (search_id)
GROUP BY search_id, filter_count
