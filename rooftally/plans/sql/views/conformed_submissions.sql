-- Each submission once, in the types and words of the listings.
WITH tidied AS (
    SELECT DISTINCT
        submission_id, submitted_at, bhk, house_floor, building_floor, property_age, square_feet, sqft_cost,
        maint_fee, bathrooms, balcony, availability_date, deposit_cost, hoa_fees::DOUBLE AS hoa_fees,
        CASE COLUMNS(['gym', 'convention_hall', 'swimming_pool']) WHEN true THEN 'yes' WHEN false THEN 'no' END,
        CASE it_hub_present WHEN true THEN 'yes' WHEN false THEN 'none' END AS it_hub_present,
        nullif(lower(trim(array_to_string(security, ', '), E' \t\n\x0B\f\r')), '') AS security,
        nullif(lower(trim(COLUMNS([
            'city', 'locality', 'property_purpose', 'house_type', 'facing', 'property_condition', 'parking',
            'water_supply', 'furnishing', 'flooring_type', 'roof_type', 'property_style', 'view', 'nearby_schools',
            'nearby_hospitals', 'nearby_supermarkets', 'lot_shape', 'sewer_system', 'address', 'owner_name',
            'owner_email', 'pincode', 'state', 'photos'
        ]), E' \t\n\x0B\f\r')), '')
    FROM listing_submissions
)
SELECT
    * EXCLUDE (property_purpose, nearby_schools, nearby_hospitals, nearby_supermarkets, pincode),
    if(property_purpose = 'sale', 'buy', property_purpose) AS property_purpose,
    try_cast(regexp_extract(COLUMNS('^(nearby_.*|pincode)$'), '^[0-9]{1,9}$') AS INTEGER),
    sqft_cost AS owner_price_per_sqft,
    square_feet::BIGINT * sqft_cost AS total_sqft_cost,
    square_feet::BIGINT * maint_fee AS maintenance_fee
FROM tidied
