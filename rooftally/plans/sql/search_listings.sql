SELECT * EXCLUDE (address, owner_name, owner_email, owner_phone)
FROM listings
WHERE row_no IN (
    SELECT row_no
    FROM tidy_listings
    WHERE property_purpose = 'rent' AND locality = 'zorvapet' AND house_type = 'apartment' AND bhk = 2
        AND property_age = 5
)
