WITH sides AS (
    SELECT
        property_purpose,
        locality,
        amenity,
        unit_price,
        CASE
            WHEN amenity IN ('security', 'it_hub_present') THEN nullif(answer, 'unknown') != 'none'
            WHEN answer IN ('yes', 'no') THEN answer = 'yes'
        END AS has_it
    FROM offers
    UNPIVOT (answer FOR amenity IN (gym, swimming_pool, convention_hall, security, it_hub_present))
    WHERE unit_price IS NOT NULL
)
SELECT
    property_purpose,
    locality,
    amenity,
    count(*) FILTER (has_it) AS with_count,
    count(*) FILTER (NOT has_it) AS without_count,
    avg(unit_price) FILTER (has_it) AS avg_with,
    avg(unit_price) FILTER (NOT has_it) AS avg_without,
    avg_with / avg_without AS premium_ratio
FROM sides
GROUP BY property_purpose, locality, amenity
HAVING with_count > 0 AND without_count > 0
