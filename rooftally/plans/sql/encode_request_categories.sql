WITH sizes AS (SELECT property_purpose, column_no, count(*)::INTEGER AS known FROM numbered_categories GROUP BY ALL)
SELECT
    request_id,
    property_purpose,
    list(coalesce(label_index, known, 0) ORDER BY column_no) AS label_indexes,
    coalesce(list(column_name ORDER BY column_no) FILTER (label_index IS NULL), []) AS unseen_columns
FROM request_categories
LEFT JOIN numbered_categories USING (property_purpose, column_name, column_no, category)
LEFT JOIN sizes USING (property_purpose, column_no)
GROUP BY request_id, property_purpose
