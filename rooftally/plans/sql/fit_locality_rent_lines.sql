SELECT
    locality,
    count(*) AS listing_count,
    slope,
    intercept,
    sqrt(avg(pow(price - intercept - slope * square_feet, 2))) AS rmse,
    1 - avg(pow(price - intercept - slope * square_feet, 2)) / nullif(var_pop(price), 0) AS r2
FROM offers
JOIN rent_lines USING (locality)
WHERE property_purpose = 'rent' AND unit_price IS NOT NULL
GROUP BY locality, slope, intercept
