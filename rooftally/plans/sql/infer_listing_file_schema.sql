SELECT
    file_id,
    field_no,
    header,
    CASE count(stripped)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(stripped AS INTEGER)) FILTER (regexp_full_match(stripped, '-?[0-9]+')) THEN 'int'
        WHEN count(try_cast(stripped AS BIGINT)) FILTER (regexp_full_match(stripped, '-?[0-9]+')) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(stripped, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN count(try_cast(stripped AS DATE)) FILTER (regexp_full_match(stripped, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
            THEN 'date'
        WHEN count(*) FILTER (lower(stripped) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(stripped) AS value_count
FROM header_fields
LEFT JOIN data_fields USING (file_id, field_no)
GROUP BY file_id, field_no, header
