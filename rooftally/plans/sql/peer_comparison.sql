SELECT
    row_no,
    count(*) OVER peers AS peer_count,
    square_feet / avg(square_feet) OVER peers AS area_ratio,
    price / avg(price) OVER peers AS price_ratio,
    percent_rank() OVER (peers ORDER BY price) AS price_percent_rank
FROM offers
WHERE unit_price IS NOT NULL
WINDOW peers AS (PARTITION BY property_purpose, locality, house_type)
