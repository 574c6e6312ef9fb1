WITH forms AS (
    SELECT DISTINCT
        *,
        CASE
            WHEN (password = re_password) IS NOT TRUE THEN 'password_mismatch'
            WHEN coalesce(trim(email, E' \t\n\x0B\f\r'), '') = '' THEN 'blank_email'
            WHEN email IN (SELECT email FROM accounts WHERE user_role = 'Customer') THEN 'already_registered'
        END AS refusal
    FROM signups
),
queued AS (
    SELECT *, row_number() OVER (PARTITION BY email, refusal ORDER BY signed_up_at, signup_id) AS place FROM forms
)
SELECT
    signup_id,
    coalesce(refusal, if(place = 1, 'registered', 'already_registered')) AS status,
    name,
    email,
    if(status = 'registered', sha256(password), NULL) AS password_hash
FROM queued
