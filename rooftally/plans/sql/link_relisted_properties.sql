WITH RECURSIVE links AS (
    SELECT a.row_no AS one, b.row_no AS other FROM tidy_listings AS a JOIN tidy_listings AS b USING (property_id)
    UNION
    SELECT a.row_no, b.row_no
    FROM tidy_listings AS a
    JOIN tidy_listings AS b USING (locality, address, house_floor, square_feet)
),
reached AS (
    SELECT row_no, row_no AS member FROM listings
    UNION
    SELECT row_no, other FROM reached JOIN links ON one = member
)
SELECT row_no, min(member) AS group_id, count(*) AS group_size, row_no = max(member) AS is_latest
FROM reached
GROUP BY row_no
