-- Clean listings with the derived features, as of 1 April 2025.
SELECT
    *,
    bhk::BIGINT * square_feet AS bhk_sqft,
    coalesce(date_diff('month', DATE '2025-04-01', availability_date) + (day(availability_date) - 1) / 31, 0)
        AS months_to_availability,
    (photos NOT IN ('no', 'unknown'))::INTEGER AS has_photos,
    (gym = 'yes')::INTEGER + (swimming_pool = 'yes')::INTEGER + (convention_hall = 'yes')::INTEGER
        + (security NOT IN ('none', 'unknown'))::INTEGER AS amenity_score,
    (it_hub_present NOT IN ('none', 'unknown'))::INTEGER AS is_near_it_hub,
    availability_date IS NULL AS availability_missing
FROM filled_listings
