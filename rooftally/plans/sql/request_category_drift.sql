WITH counts AS (
    SELECT property_purpose, column_name, category, count(request_id) AS asked, count(row_no) AS listed
    FROM (SELECT * FROM request_categories UNION ALL BY NAME SELECT * FROM listing_categories)
    WHERE column_name != 'property_purpose'
    GROUP BY ALL
),
totals AS (
    SELECT *, (sum(asked) OVER col)::BIGINT AS request_count, (sum(listed) OVER col)::BIGINT AS listing_count
    FROM counts
    WINDOW col AS (PARTITION BY property_purpose, column_name)
)
SELECT
    property_purpose,
    column_name,
    request_count,
    listing_count,
    sum(abs(asked / request_count - listed / listing_count)) / 2 AS distance,
    sum(if(listed = 0, asked, 0))::BIGINT AS unseen_requests
FROM totals
WHERE request_count > 0 AND listing_count > 0
GROUP BY ALL
