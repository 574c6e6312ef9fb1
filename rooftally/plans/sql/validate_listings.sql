SELECT
    row_no,
    field_name,
    CASE
        WHEN data_type = 'string' AND NOT list_contains(
            list_transform(choices, lambda choice: coalesce(lower(trim(choice, E' \t\n\x0B\f\r')), '')), tidy
        ) THEN 'not_a_choice'
        WHEN data_type IN ('int', 'double') AND try_cast(stored AS DOUBLE) < min_value THEN 'below_min'
        WHEN data_type IN ('int', 'double') AND try_cast(stored AS DOUBLE) > max_value THEN 'above_max'
    END AS problem
FROM listing_values
JOIN listing_columns USING (column_name)
JOIN form_fields ON field_name = column_name
WHERE problem IS NOT NULL
