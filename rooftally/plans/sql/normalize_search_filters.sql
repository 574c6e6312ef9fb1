SELECT *, filter_key IN (SELECT column_name FROM listing_columns) AS is_known FROM search_filters
