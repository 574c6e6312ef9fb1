SELECT
    owner_email,
    count(*) AS listing_count,
    count(*) FILTER (property_purpose = 'buy') AS buy_count,
    count(*) FILTER (property_purpose = 'rent') AS rent_count,
    count(DISTINCT property_id) AS property_count,
    count(DISTINCT locality) AS locality_count,
    sum(if(
        property_purpose = 'buy' AND owner_price_per_sqft > 0 AND square_feet > 0,
        owner_price_per_sqft::BIGINT * square_feet,
        0
    ))::BIGINT AS asking_value,
    sum(if(property_purpose = 'rent' AND rent_montly_cost > 0, rent_montly_cost, 0))::BIGINT AS monthly_rent,
    owner_email IN (
        SELECT lower(trim(email, E' \t\n\x0B\f\r')) FROM accounts WHERE user_role = 'Admin Owner' AND email IS NOT NULL
    ) AS has_account
FROM tidy_listings
WHERE owner_email IS NOT NULL
GROUP BY owner_email
