-- Labelled sales and rentals with their price, and a unit price where price and area are positive.
SELECT
    *,
    if(property_purpose = 'buy', owner_price_per_sqft, rent_montly_cost) AS price,
    CASE WHEN price > 0 AND square_feet > 0 THEN price / if(property_purpose = 'buy', 1, square_feet) END AS unit_price
FROM labelled_listings
WHERE property_purpose IN ('buy', 'rent')
