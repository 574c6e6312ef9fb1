-- Listings with text stripped and lower-cased; blank text is null.
SELECT
    row_no,
    nullif(lower(trim(property_id, E' \t\n\x0B\f\r')), '') AS property_id,
    nullif(lower(trim(city, E' \t\n\x0B\f\r')), '') AS city,
    nullif(lower(trim(locality, E' \t\n\x0B\f\r')), '') AS locality,
    nullif(lower(trim(property_purpose, E' \t\n\x0B\f\r')), '') AS property_purpose,
    nullif(lower(trim(house_type, E' \t\n\x0B\f\r')), '') AS house_type,
    bhk,
    house_floor,
    building_floor,
    property_age,
    nullif(lower(trim(facing, E' \t\n\x0B\f\r')), '') AS facing,
    square_feet,
    rent_montly_cost,
    owner_price_per_sqft,
    gov_price_per_sqft,
    nullif(lower(trim(security, E' \t\n\x0B\f\r')), '') AS security,
    nullif(lower(trim(gym, E' \t\n\x0B\f\r')), '') AS gym,
    nullif(lower(trim(convention_hall, E' \t\n\x0B\f\r')), '') AS convention_hall,
    nullif(lower(trim(parking, E' \t\n\x0B\f\r')), '') AS parking,
    nullif(lower(trim(water_supply, E' \t\n\x0B\f\r')), '') AS water_supply,
    bathrooms,
    balcony,
    availability_date,
    deposit_cost,
    nullif(lower(trim(furnishing, E' \t\n\x0B\f\r')), '') AS furnishing,
    hoa_fees,
    nullif(lower(trim(flooring_type, E' \t\n\x0B\f\r')), '') AS flooring_type,
    nullif(lower(trim(roof_type, E' \t\n\x0B\f\r')), '') AS roof_type,
    nullif(lower(trim(property_style, E' \t\n\x0B\f\r')), '') AS property_style,
    nullif(lower(trim(view, E' \t\n\x0B\f\r')), '') AS view,
    nearby_schools,
    nearby_hospitals,
    nearby_supermarkets,
    nullif(lower(trim(it_hub_present, E' \t\n\x0B\f\r')), '') AS it_hub_present,
    nullif(lower(trim(swimming_pool, E' \t\n\x0B\f\r')), '') AS swimming_pool,
    nullif(lower(trim(lot_shape, E' \t\n\x0B\f\r')), '') AS lot_shape,
    nullif(lower(trim(sewer_system, E' \t\n\x0B\f\r')), '') AS sewer_system,
    nullif(lower(trim(address, E' \t\n\x0B\f\r')), '') AS address,
    nullif(lower(trim(owner_name, E' \t\n\x0B\f\r')), '') AS owner_name,
    nullif(lower(trim(owner_email, E' \t\n\x0B\f\r')), '') AS owner_email,
    nullif(lower(trim(owner_phone, E' \t\n\x0B\f\r')), '') AS owner_phone,
    pincode,
    nullif(lower(trim(state, E' \t\n\x0B\f\r')), '') AS state,
    nullif(lower(trim(photos, E' \t\n\x0B\f\r')), '') AS photos
FROM listings
