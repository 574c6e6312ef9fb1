SELECT
    attempt_id,
    account_no,
    coalesce(password_hash = sha256(password), false) AS success,
    if(success, name, NULL) AS user_name
FROM login_attempts AS t
LEFT JOIN accounts AS a ON a.user_role = t.user_role AND login_name != '' AND login_name IN (email, name)
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY account_no) = 1
