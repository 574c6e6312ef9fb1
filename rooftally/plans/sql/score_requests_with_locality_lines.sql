SELECT
    request_id,
    CASE WHEN own.slope IS NOT NULL THEN 'locality' WHEN overall.slope IS NOT NULL THEN 'overall' ELSE 'none' END
        AS basis,
    coalesce(own.intercept + own.slope * square_feet, overall.intercept + overall.slope * square_feet) AS predicted_rent
FROM tidy_requests AS r
LEFT JOIN rent_lines AS own ON own.locality = coalesce(r.locality, 'unknown')
LEFT JOIN rent_lines AS overall ON overall.locality IS NULL
WHERE property_purpose = 'rent'
