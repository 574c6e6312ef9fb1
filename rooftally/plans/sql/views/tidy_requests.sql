-- Each valuation request once, with its text stripped and lower-cased; blank text is null.
SELECT DISTINCT
    request_id,
    requested_at,
    bhk,
    square_feet,
    nullif(lower(trim(COLUMNS([
        'city', 'locality', 'property_purpose', 'house_type', 'facing', 'security', 'gym', 'convention_hall',
        'parking', 'water_supply', 'availability_date', 'furnishing', 'flooring_type', 'roof_type', 'property_style',
        'view', 'it_hub_present', 'swimming_pool', 'lot_shape', 'sewer_system', 'photos'
    ]), E' \t\n\x0B\f\r')), '')
FROM valuation_requests
