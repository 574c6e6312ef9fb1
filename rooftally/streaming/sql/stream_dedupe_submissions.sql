SELECT DISTINCT
    submission_id, submitted_at::DATE AS submitted_on, locality, property_purpose, square_feet, sqft_cost, owner_email
FROM listing_submissions
