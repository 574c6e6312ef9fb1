SELECT
    column_name,
    data_type,
    count(row_no) AS row_count,
    count(row_no) - count(stored) AS null_count,
    count(stored) - count(tidy) AS blank_count,
    count(*) FILTER (data_type = 'string' AND stored != tidy) AS untidy_count,
    count(DISTINCT if(data_type = 'double' AND tidy = '-0.0', '0.0', tidy)) AS distinct_count
FROM listing_columns
LEFT JOIN listing_values USING (column_name)
GROUP BY column_name, data_type
