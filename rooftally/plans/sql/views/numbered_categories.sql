-- The category values of each purpose and column, numbered by falling frequency.
SELECT
    property_purpose,
    column_name,
    column_no,
    category,
    count(*) AS frequency,
    (row_number() OVER (PARTITION BY property_purpose, column_name ORDER BY count(*) DESC, category) - 1)::INTEGER
        AS label_index
FROM listing_categories
GROUP BY property_purpose, column_name, column_no, category
