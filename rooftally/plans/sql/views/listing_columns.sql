-- The names and types of the 43 columns that describe a listing.
SELECT
    column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
FROM (DESCRIBE listings)
WHERE column_name != 'row_no'
