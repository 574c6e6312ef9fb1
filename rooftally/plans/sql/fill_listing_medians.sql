WITH measures AS (
    SELECT
        row_no,
        nullif(COLUMNS([
            'bhk', 'house_floor', 'building_floor', 'property_age', 'square_feet', 'bathrooms', 'balcony', 'hoa_fees',
            'nearby_schools', 'nearby_hospitals', 'nearby_supermarkets'
        ])::DOUBLE, 'NaN'::DOUBLE)
    FROM listings
)
SELECT
    row_no,
    coalesce(COLUMNS(* EXCLUDE (row_no)), median(COLUMNS(* EXCLUDE (row_no))) OVER (), 0),
    (11 - list_count([*COLUMNS(* EXCLUDE (row_no))]))::INTEGER AS filled_count
FROM measures
