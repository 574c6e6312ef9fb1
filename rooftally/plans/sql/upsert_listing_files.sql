WITH keyed AS (
    SELECT * REPLACE (upper(trim(property_id, E' \t\n\x0B\f\r')) AS property_id)
    FROM (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM accepted_records)
)
SELECT
    property_id,
    CASE
        WHEN count(file_id) OVER property = 0 THEN 'kept'
        WHEN count(row_no) OVER property = 0 THEN 'inserted'
        ELSE 'updated'
    END AS action,
    count(*) OVER property AS versions,
    locality,
    property_purpose,
    square_feet,
    owner_price_per_sqft,
    rent_montly_cost,
    availability_date
FROM keyed
WHERE property_id != ''
WINDOW property AS (PARTITION BY property_id)
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY file_id DESC NULLS LAST, record_no DESC, row_no DESC) = 1
