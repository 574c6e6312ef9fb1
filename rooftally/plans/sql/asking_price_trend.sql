WITH described AS (
    SELECT submission_id, submitted_at, sqft_cost, maint_fee, property_condition, struct_pack(
        city, locality, property_purpose, house_type, bhk, house_floor, building_floor, property_age, facing,
        square_feet, security, gym, convention_hall, parking, water_supply, bathrooms, balcony, availability_date,
        deposit_cost, furnishing, hoa_fees, flooring_type, roof_type, property_style, view, nearby_schools,
        nearby_hospitals, nearby_supermarkets, it_hub_present, swimming_pool, lot_shape, sewer_system, address,
        owner_name, owner_email, pincode, state, photos
    ) AS property
    FROM (SELECT * FROM conformed_submissions UNION ALL BY NAME SELECT * FROM tidy_listings)
), sales AS (
    SELECT coalesce(property.locality, 'unknown') AS locality, date_trunc('week', submitted_at)::DATE AS week, sqft_cost
    FROM described
    QUALIFY count(*) OVER (PARTITION BY property) = count(submission_id) OVER (PARTITION BY property)
        AND row_number() OVER (
            PARTITION BY property, sqft_cost, maint_fee, property_condition ORDER BY submitted_at, submission_id
        ) = 1
        AND property.property_purpose = 'buy'
        AND sqft_cost > 0
)
SELECT
    locality,
    week_start,
    count(*) FILTER (week = week_start) AS submission_count,
    median(sqft_cost::DOUBLE) FILTER (week = week_start) AS median_price,
    median(sqft_cost::DOUBLE) FILTER (week_start - week BETWEEN 0 AND 21) AS four_week_median,
    median(sqft_cost::DOUBLE) FILTER (week_start - week BETWEEN 28 AND 49) AS earlier_median,
    100 * (four_week_median - earlier_median) / earlier_median AS change_pct
FROM (SELECT DISTINCT locality, week AS week_start FROM sales)
JOIN sales USING (locality)
GROUP BY locality, week_start
