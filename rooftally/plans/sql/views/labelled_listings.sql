-- Tidy listings with 'unknown' for missing text.
SELECT * REPLACE (
    coalesce(property_id, 'unknown') AS property_id,
    coalesce(city, 'unknown') AS city,
    coalesce(locality, 'unknown') AS locality,
    coalesce(property_purpose, 'unknown') AS property_purpose,
    coalesce(house_type, 'unknown') AS house_type,
    coalesce(facing, 'unknown') AS facing,
    coalesce(security, 'unknown') AS security,
    coalesce(gym, 'unknown') AS gym,
    coalesce(convention_hall, 'unknown') AS convention_hall,
    coalesce(parking, 'unknown') AS parking,
    coalesce(water_supply, 'unknown') AS water_supply,
    coalesce(furnishing, 'unknown') AS furnishing,
    coalesce(flooring_type, 'unknown') AS flooring_type,
    coalesce(roof_type, 'unknown') AS roof_type,
    coalesce(property_style, 'unknown') AS property_style,
    coalesce(view, 'unknown') AS view,
    coalesce(it_hub_present, 'unknown') AS it_hub_present,
    coalesce(swimming_pool, 'unknown') AS swimming_pool,
    coalesce(lot_shape, 'unknown') AS lot_shape,
    coalesce(sewer_system, 'unknown') AS sewer_system,
    coalesce(address, 'unknown') AS address,
    coalesce(owner_name, 'unknown') AS owner_name,
    coalesce(owner_email, 'unknown') AS owner_email,
    coalesce(owner_phone, 'unknown') AS owner_phone,
    coalesce(state, 'unknown') AS state,
    coalesce(photos, 'unknown') AS photos
)
FROM tidy_listings
