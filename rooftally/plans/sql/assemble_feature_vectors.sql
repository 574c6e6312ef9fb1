WITH slots AS (
    SELECT
        *,
        if(property_purpose = 'buy', 16, 17) AS numbers,
        numbers + row_number() OVER (PARTITION BY property_purpose ORDER BY column_no, label_index) - 1 AS slot,
        numbers + count(*) OVER (PARTITION BY property_purpose) AS slot_count
    FROM numbered_categories
),
hot AS (
    SELECT row_no, max(slot_count)::INTEGER AS vector_size, list(slot::INTEGER ORDER BY slot) AS hot_positions
    FROM listing_categories
    JOIN slots USING (property_purpose, column_name, category)
    GROUP BY row_no
)
SELECT
    row_no,
    property_purpose,
    vector_size,
    if(
        property_purpose = 'buy',
        [
            bhk, house_floor, building_floor, property_age, square_feet, bathrooms, balcony, hoa_fees,
            nearby_schools, nearby_hospitals, nearby_supermarkets,
            bhk_sqft, months_to_availability, amenity_score, has_photos, is_near_it_hub
        ],
        [
            bhk, house_floor, building_floor, property_age, square_feet, bathrooms, balcony, deposit_cost, hoa_fees,
            nearby_schools, nearby_hospitals, nearby_supermarkets,
            bhk_sqft, months_to_availability, has_photos, amenity_score, is_near_it_hub
        ]
    ) AS numeric_values,
    hot_positions
FROM featured_listings
JOIN hot USING (row_no)
