WITH dated AS (
    SELECT
        *,
        requested_at::DATE AS asked_on,
        try_cast(regexp_extract(availability_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS free_on
    FROM tidy_requests
)
SELECT
    request_id,
    coalesce(bhk::BIGINT * square_feet, 0) AS bhk_sqft,
    coalesce(
        date_diff('month', asked_on, free_on)
            + if(free_on = last_day(free_on) AND asked_on = last_day(asked_on), 0, (day(free_on) - day(asked_on)) / 31),
        0
    ) AS months_to_availability,
    if(photos NOT IN ('no', 'unknown'), 1, 0) AS has_photos,
    if(gym = 'yes', 1, 0) + if(swimming_pool = 'yes', 1, 0) + if(convention_hall = 'yes', 1, 0)
        + if(security NOT IN ('none', 'unknown'), 1, 0) AS amenity_score,
    if(it_hub_present NOT IN ('none', 'unknown'), 1, 0) AS is_near_it_hub,
    free_on IS NULL AS availability_missing
FROM dated
