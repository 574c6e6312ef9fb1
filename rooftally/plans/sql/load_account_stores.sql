SELECT
    user_role,
    count(account_no) AS account_count,
    count(account_no) FILTER (coalesce(trim(email, E' \t\n\x0B\f\r'), '') = '') AS blank_emails,
    count(DISTINCT email) FILTER (trim(email, E' \t\n\x0B\f\r') != '') AS distinct_emails,
    count(account_no) FILTER (regexp_full_match(password_hash, '[0-9a-f]{64}') IS NOT TRUE) AS bad_hashes
FROM (VALUES ('Customer'), ('Admin Owner')) AS roles (user_role)
LEFT JOIN accounts USING (user_role)
GROUP BY user_role
