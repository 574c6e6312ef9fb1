SELECT row_no, count(search_id) AS matched_searches, count(*) FILTER (place <= 10) AS shown_searches
FROM listings
LEFT JOIN search_matches USING (row_no)
GROUP BY row_no
