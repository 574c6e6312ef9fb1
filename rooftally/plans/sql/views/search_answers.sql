-- For each search, how many listings match and the first ten of them.
SELECT
    search_id,
    count(row_no) AS match_count,
    coalesce(list(row_no ORDER BY row_no) FILTER (place <= 10), []) AS first_matches
FROM tidy_searches
LEFT JOIN search_matches USING (search_id)
GROUP BY search_id
