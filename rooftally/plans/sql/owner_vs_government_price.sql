SELECT
    locality,
    house_type,
    count(*) AS listing_count,
    avg(price) AS avg_owner_price,
    avg(gov_price_per_sqft) AS avg_gov_price,
    median(price / gov_price_per_sqft) AS median_markup,
    count(*) FILTER (price < gov_price_per_sqft) AS below_gov_count
FROM offers
WHERE property_purpose = 'buy' AND price > 0 AND gov_price_per_sqft > 0
GROUP BY locality, house_type
