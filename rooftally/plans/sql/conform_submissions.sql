SELECT
    submission_id, city, locality, property_purpose, house_type, bhk, house_floor, building_floor, property_age,
    facing, square_feet, owner_price_per_sqft, security, gym, convention_hall, parking, water_supply, bathrooms,
    balcony, availability_date, deposit_cost, furnishing, hoa_fees, flooring_type, roof_type, property_style, view,
    nearby_schools, nearby_hospitals, nearby_supermarkets, it_hub_present, swimming_pool, lot_shape, sewer_system,
    address, owner_name, owner_email, pincode, state, photos, property_condition, total_sqft_cost, maintenance_fee
FROM conformed_submissions
