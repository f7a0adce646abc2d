SELECT account_id, rep_id, coalesce(log_rows, 0) AS usage_rows
FROM $listed_accounts LEFT JOIN $lifetime_cents USING (account_id)
WHERE coalesce(cents, 0) = 0
