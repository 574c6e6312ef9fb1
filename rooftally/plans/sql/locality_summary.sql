SELECT
    property_purpose,
    coalesce(o.city, 'ALL') AS city,
    coalesce(o.locality, 'ALL') AS locality,
    coalesce(o.house_type, 'ALL') AS house_type,
    count(*) AS listing_count,
    count(*) FILTER (price > 0) AS priced_count,
    avg(price) FILTER (price > 0) AS avg_price,
    median(price::DOUBLE) FILTER (price > 0) AS median_price,
    min(price) FILTER (price > 0) AS min_price,
    max(price) FILTER (price > 0) AS max_price,
    avg(square_feet) FILTER (square_feet > 0) AS avg_square_feet
FROM offers AS o
GROUP BY property_purpose, ROLLUP (o.city, o.locality, o.house_type)
