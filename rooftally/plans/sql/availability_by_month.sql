WITH dated AS (
    SELECT property_purpose, locality, date_trunc('month', availability_date)::DATE AS month_start, count(*) AS added
    FROM offers
    WHERE availability_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        property_purpose,
        locality,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
    GROUP BY property_purpose, locality
)
SELECT
    property_purpose,
    locality,
    month_start,
    coalesce(added, 0) AS new_listings,
    sum(added) OVER (PARTITION BY property_purpose, locality ORDER BY month_start)::BIGINT AS available_listings
FROM calendar
LEFT JOIN dated USING (property_purpose, locality, month_start)
