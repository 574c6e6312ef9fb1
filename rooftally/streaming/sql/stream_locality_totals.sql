SELECT
    coalesce(locality, 'unknown') AS locality,
    coalesce(property_purpose, 'unknown') AS property_purpose,
    count(*) AS submission_count,
    avg(sqft_cost) AS avg_sqft_cost,
    coalesce(sum(total_sqft_cost), 0)::BIGINT AS total_cost,
    last(submission_id ORDER BY submitted_at, submission_id) AS latest_submission_id,
    last(sqft_cost ORDER BY submitted_at, submission_id) AS latest_sqft_cost
FROM conformed_submissions
GROUP BY ALL
