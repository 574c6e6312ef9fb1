WITH found AS (
    SELECT file_id, column_name, list(field_no ORDER BY field_no) AS field_nos FROM header_fields GROUP BY ALL
),
expected AS (
    SELECT file_id, unnest((SELECT list(column_name) FROM listing_columns)) AS column_name, true AS is_expected
    FROM (SELECT DISTINCT file_id FROM header_fields)
)
SELECT
    file_id,
    column_name,
    CASE
        WHEN is_expected IS NULL THEN 'unknown'
        WHEN field_nos IS NULL THEN 'missing'
        WHEN len(field_nos) = 1 THEN 'ok'
        ELSE 'collision'
    END AS status,
    coalesce(field_nos, []) AS field_nos
FROM found
FULL JOIN expected USING (file_id, column_name)
