SELECT
    row_no,
    if(property_purpose IN ('buy', 'rent'), property_purpose, 'quarantine') AS destination,
    property_id,
    property_purpose,
    locality,
    square_feet,
    if(property_purpose = 'rent', NULL, owner_price_per_sqft) AS owner_price_per_sqft,
    if(property_purpose = 'rent', NULL, gov_price_per_sqft) AS gov_price_per_sqft,
    if(property_purpose = 'buy', NULL, rent_montly_cost) AS rent_montly_cost,
    if(property_purpose = 'buy', NULL, deposit_cost) AS deposit_cost
FROM filled_listings
