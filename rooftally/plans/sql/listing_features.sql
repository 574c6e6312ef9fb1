SELECT row_no, bhk_sqft, months_to_availability, has_photos, amenity_score, is_near_it_hub, availability_missing
FROM featured_listings
