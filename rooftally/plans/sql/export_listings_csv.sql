SELECT * REPLACE (
    nullif(property_id, '') AS property_id,
    nullif(city, '') AS city,
    nullif(locality, '') AS locality,
    nullif(property_purpose, '') AS property_purpose,
    nullif(house_type, '') AS house_type,
    nullif(facing, '') AS facing,
    nullif(security, '') AS security,
    nullif(gym, '') AS gym,
    nullif(convention_hall, '') AS convention_hall,
    nullif(parking, '') AS parking,
    nullif(water_supply, '') AS water_supply,
    nullif(furnishing, '') AS furnishing,
    nullif(flooring_type, '') AS flooring_type,
    nullif(roof_type, '') AS roof_type,
    nullif(property_style, '') AS property_style,
    nullif(view, '') AS view,
    nullif(it_hub_present, '') AS it_hub_present,
    nullif(swimming_pool, '') AS swimming_pool,
    nullif(lot_shape, '') AS lot_shape,
    nullif(sewer_system, '') AS sewer_system,
    nullif(address, '') AS address,
    nullif(owner_name, '') AS owner_name,
    nullif(owner_email, '') AS owner_email,
    nullif(owner_phone, '') AS owner_phone,
    nullif(state, '') AS state,
    nullif(photos, '') AS photos
)
FROM listings
