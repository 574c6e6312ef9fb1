-- The uploaded records all of whose values fit their columns, as typed listings.
WITH leftmost AS (
    SELECT file_id, record_no, column_name, data_type, if(data_type = 'string', field, stripped) AS text
    FROM data_fields
    LEFT JOIN listing_columns USING (column_name)
    QUALIFY row_number() OVER (PARTITION BY file_id, record_no, column_name ORDER BY field = '', field_no) = 1
),
fitting AS (
    SELECT file_id, record_no, map_from_entries(list((column_name, nullif(text, '')))) AS given
    FROM leftmost
    GROUP BY file_id, record_no
    HAVING bool_and(text IS NULL OR CASE data_type
        WHEN 'int' THEN regexp_full_match(text, '-?[0-9]+(\.0)?') AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
        WHEN 'date' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(text AS DATE) IS NOT NULL
        ELSE true
    END)
)
SELECT
    file_id,
    record_no,
    given['property_id'] AS property_id,
    given['city'] AS city,
    given['locality'] AS locality,
    given['property_purpose'] AS property_purpose,
    given['house_type'] AS house_type,
    given['bhk']::INTEGER AS bhk,
    given['house_floor']::INTEGER AS house_floor,
    given['building_floor']::INTEGER AS building_floor,
    given['property_age']::INTEGER AS property_age,
    given['facing'] AS facing,
    given['square_feet']::INTEGER AS square_feet,
    given['rent_montly_cost']::INTEGER AS rent_montly_cost,
    given['owner_price_per_sqft']::INTEGER AS owner_price_per_sqft,
    given['gov_price_per_sqft']::INTEGER AS gov_price_per_sqft,
    given['security'] AS security,
    given['gym'] AS gym,
    given['convention_hall'] AS convention_hall,
    given['parking'] AS parking,
    given['water_supply'] AS water_supply,
    given['bathrooms']::INTEGER AS bathrooms,
    given['balcony']::INTEGER AS balcony,
    given['availability_date']::DATE AS availability_date,
    given['deposit_cost']::INTEGER AS deposit_cost,
    given['furnishing'] AS furnishing,
    given['hoa_fees']::DOUBLE AS hoa_fees,
    given['flooring_type'] AS flooring_type,
    given['roof_type'] AS roof_type,
    given['property_style'] AS property_style,
    given['view'] AS view,
    given['nearby_schools']::INTEGER AS nearby_schools,
    given['nearby_hospitals']::INTEGER AS nearby_hospitals,
    given['nearby_supermarkets']::INTEGER AS nearby_supermarkets,
    given['it_hub_present'] AS it_hub_present,
    given['swimming_pool'] AS swimming_pool,
    given['lot_shape'] AS lot_shape,
    given['sewer_system'] AS sewer_system,
    given['address'] AS address,
    given['owner_name'] AS owner_name,
    given['owner_email'] AS owner_email,
    given['owner_phone'] AS owner_phone,
    given['pincode']::INTEGER AS pincode,
    given['state'] AS state,
    given['photos'] AS photos
FROM fitting
