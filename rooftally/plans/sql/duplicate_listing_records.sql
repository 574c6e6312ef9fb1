SELECT first_row_no, last_row_no, copies, id_count
FROM (
    SELECT
        * EXCLUDE (row_no, property_id),
        min(row_no) AS first_row_no,
        max(row_no) AS last_row_no,
        count(*) AS copies,
        count(DISTINCT property_id) AS id_count
    FROM tidy_listings
    GROUP BY ALL
)
WHERE copies > 1
