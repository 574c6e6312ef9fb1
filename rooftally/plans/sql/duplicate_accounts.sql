SELECT
    user_role,
    coalesce(lower(trim(email, E' \t\n\x0B\f\r')), '') AS email_key,
    count(*) AS account_count,
    min(account_no) AS first_account_no,
    count(DISTINCT email) AS spellings,
    count(DISTINCT password_hash) AS password_count
FROM accounts
GROUP BY user_role, email_key
HAVING account_count > 1
