-- One row per sale or rental and category column of its model.
SELECT row_no, property_purpose, column_name, column_no, coalesce(tidy, 'unknown') AS category
FROM offers
JOIN listing_values USING (row_no)
JOIN category_columns USING (property_purpose, column_name)
