-- One row per request for a price or a rent and category column of its model.
WITH answers AS (
    SELECT *
    FROM (SELECT request_id, property_purpose AS purpose, COLUMNS(* EXCLUDE (request_id))::VARCHAR FROM tidy_requests)
    UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS(* EXCLUDE (request_id, purpose))))
)
SELECT request_id, c.property_purpose, c.column_name, column_no, coalesce(answer, 'unknown') AS category
FROM answers AS a
JOIN category_columns AS c ON c.property_purpose = a.purpose AND c.column_name = a.column_name
