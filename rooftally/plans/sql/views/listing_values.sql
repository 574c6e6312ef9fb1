-- One row per listing and column, with the value as stored text and as tidy text.
SELECT row_no, column_name, stored, nullif(lower(trim(stored, E' \t\n\x0B\f\r')), '') AS tidy
FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM listings)
UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
