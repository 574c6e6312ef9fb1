WITH sales AS (
    SELECT locality, count(*) AS buy_count, median(owner_price_per_sqft::DOUBLE) AS median_price_per_sqft
    FROM tidy_listings
    WHERE property_purpose = 'buy' AND owner_price_per_sqft > 0
    GROUP BY locality
),
rentals AS (
    SELECT locality, count(*) AS rent_count, median(rent_montly_cost / square_feet) AS median_rent_per_sqft
    FROM tidy_listings
    WHERE property_purpose = 'rent' AND rent_montly_cost > 0 AND square_feet > 0
    GROUP BY locality
)
SELECT
    locality,
    buy_count,
    rent_count,
    median_price_per_sqft,
    median_rent_per_sqft,
    1200 * median_rent_per_sqft / median_price_per_sqft AS yield_pct,
    rank() OVER (ORDER BY round(yield_pct, 6) DESC)::INTEGER AS yield_rank
FROM sales
JOIN rentals USING (locality)
