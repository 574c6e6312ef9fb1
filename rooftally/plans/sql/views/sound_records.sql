-- The uploaded records whose quoting is sound, split into their fields.
SELECT
    file_id,
    record_no,
    list_transform(
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM listing_csv
WHERE regexp_full_match(record_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),)+')
