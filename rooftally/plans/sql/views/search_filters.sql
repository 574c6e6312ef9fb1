-- The criteria and further filters of each search; the last value of a repeated key counts.
WITH given AS (
    SELECT
        search_id,
        list_concat([
            {'filter_key': 'property_purpose', 'filter_value': property_purpose},
            {'filter_key': 'locality', 'filter_value': locality},
            {'filter_key': 'house_type', 'filter_value': house_type},
            {'filter_key': 'bhk', 'filter_value': bhk::VARCHAR},
            {'filter_key': 'property_age', 'filter_value': property_age::VARCHAR}
        ], other_filters) AS entries
    FROM tidy_searches
),
tidied AS (
    SELECT
        search_id,
        place,
        replace(lower(trim(entry.filter_key, E' \t\n\x0B\f\r')), ' ', '_') AS filter_key,
        lower(trim(entry.filter_value, E' \t\n\x0B\f\r')) AS wanted
    FROM (SELECT search_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM given)
)
SELECT search_id, filter_key, arg_max(wanted, place) AS filter_value
FROM tidied
WHERE filter_key != '' AND wanted != ''
GROUP BY search_id, filter_key
