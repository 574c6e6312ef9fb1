-- The category columns of each purpose's model, in order.
WITH named AS (
    SELECT [
        'city', 'locality', 'property_purpose', 'house_type', 'facing', 'security', 'gym', 'convention_hall',
        'parking', 'water_supply', 'furnishing', 'flooring_type', 'roof_type', 'property_style', 'view',
        'it_hub_present', 'swimming_pool', 'lot_shape', 'sewer_system'
    ] AS names
),
numbered AS (SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no FROM named)
SELECT 'buy' AS property_purpose, * FROM numbered
UNION ALL
SELECT 'rent', * FROM numbered WHERE column_name != 'property_purpose'
