WITH sources AS (
    SELECT
        * REPLACE (
            upper(trim(property_id, E' \t\n\x0B\f\r')) AS property_id, if(hoa_fees = 0, 0, hoa_fees) AS hoa_fees
        ),
        row_number() OVER (ORDER BY file_id NULLS FIRST, record_no, row_no) AS place
    FROM (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM accepted_records)
), cells AS (
    SELECT property_id, place, column_name, nullif(lower(trim(stored, E' \t\n\x0B\f\r')), '') AS tidy
    FROM (SELECT place, COLUMNS(* EXCLUDE (place, row_no, file_id, record_no))::VARCHAR FROM sources)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (property_id, place))))
), changes AS (
    SELECT place, list(column_name ORDER BY column_no) AS changed_columns
    FROM (
        SELECT place, column_name
        FROM cells
        WINDOW history AS (PARTITION BY property_id, column_name ORDER BY place)
        QUALIFY row_number() OVER history > 1 AND tidy IS DISTINCT FROM lag(tidy) OVER history
    )
    JOIN (SELECT column_name, row_number() OVER () AS column_no FROM listing_columns) USING (column_name)
    GROUP BY place
), starts AS (
    SELECT *
    FROM sources
    LEFT JOIN changes USING (place)
    WHERE property_id != ''
    QUALIFY changed_columns IS NOT NULL OR place = min(place) OVER (PARTITION BY property_id)
)
SELECT
    property_id,
    (row_number() OVER (PARTITION BY property_id ORDER BY place))::INTEGER AS version_no,
    row_no,
    file_id,
    record_no,
    coalesce(changed_columns, []) AS changed_columns,
    owner_price_per_sqft,
    rent_montly_cost,
    place = max(place) OVER (PARTITION BY property_id) AS is_current
FROM starts
