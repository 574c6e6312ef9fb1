WITH stripped AS (
    SELECT DISTINCT
        submission_id,
        nullif(trim(COLUMNS('^(address|nearby_.*|owner_.*|pincode)$'), E' \t\n\x0B\f\r'), '')
    FROM listing_submissions
),
checked AS (
    SELECT
        submission_id,
        list_filter([
            CASE WHEN address IS NULL THEN 'address' END,
            CASE WHEN NOT regexp_full_match(nearby_hospitals, '[0-9]{1,9}') THEN 'nearby_hospitals' END,
            CASE WHEN NOT regexp_full_match(nearby_schools, '[0-9]{1,9}') THEN 'nearby_schools' END,
            CASE WHEN NOT regexp_full_match(nearby_supermarkets, '[0-9]{1,9}') THEN 'nearby_supermarkets' END,
            CASE WHEN regexp_full_match(owner_email, '[^@[:space:]]+@[^@[:space:]]+') IS NOT TRUE
                THEN 'owner_email' END,
            CASE WHEN owner_name IS NULL THEN 'owner_name' END,
            CASE WHEN NOT regexp_full_match(pincode, '[0-9]{6}') THEN 'pincode' END
        ], lambda field: field IS NOT NULL) AS failed_fields
    FROM stripped
)
SELECT submission_id, len(failed_fields) = 0 AS is_valid, failed_fields FROM checked
