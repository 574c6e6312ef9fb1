SELECT happened_at::DATE AS activity_date, activity, count(DISTINCT event_id) AS event_count
FROM (
    SELECT 'search' AS activity, search_id AS event_id, searched_at AS happened_at FROM customer_searches
    UNION ALL SELECT 'valuation', request_id, requested_at FROM valuation_requests
    UNION ALL SELECT 'submission', submission_id, submitted_at FROM listing_submissions
    UNION ALL SELECT 'signup', signup_id, signed_up_at FROM signups
    UNION ALL SELECT 'login', attempt_id, attempted_at FROM login_attempts
)
GROUP BY activity_date, activity
