-- One row per field of each uploaded record that has as many fields as its header.
SELECT
    file_id,
    record_no,
    field_no,
    column_name,
    fields[field_no] AS field,
    nullif(trim(field, E' \t\n\x0B\f\r'), '') AS stripped
FROM sound_records
JOIN header_fields USING (file_id)
WHERE record_no != 0 AND len(fields) = field_count
