-- One row per field of each upload's header, as written and spelt like a column.
SELECT *, replace(lower(trim(header, E' \t\n\x0B\f\r')), ' ', '_') AS column_name
FROM (
    SELECT
        file_id,
        len(fields) AS field_count,
        generate_subscripts(fields, 1)::INTEGER AS field_no,
        unnest(fields) AS header
    FROM sound_records
    WHERE record_no = 0
)
