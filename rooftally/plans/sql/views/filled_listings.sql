-- Labelled listings with 0 for missing numbers.
SELECT * REPLACE (
    coalesce(bhk, 0) AS bhk,
    coalesce(house_floor, 0) AS house_floor,
    coalesce(building_floor, 0) AS building_floor,
    coalesce(property_age, 0) AS property_age,
    coalesce(square_feet, 0) AS square_feet,
    coalesce(rent_montly_cost, 0) AS rent_montly_cost,
    coalesce(owner_price_per_sqft, 0) AS owner_price_per_sqft,
    coalesce(gov_price_per_sqft, 0) AS gov_price_per_sqft,
    coalesce(bathrooms, 0) AS bathrooms,
    coalesce(balcony, 0) AS balcony,
    coalesce(deposit_cost, 0) AS deposit_cost,
    coalesce(nullif(hoa_fees, 'NaN'::DOUBLE), 0) AS hoa_fees,
    coalesce(nearby_schools, 0) AS nearby_schools,
    coalesce(nearby_hospitals, 0) AS nearby_hospitals,
    coalesce(nearby_supermarkets, 0) AS nearby_supermarkets,
    coalesce(pincode, 0) AS pincode
)
FROM labelled_listings
