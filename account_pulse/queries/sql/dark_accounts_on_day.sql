SELECT account_id, rep_id, max(usage_date) AS last_live_date, DATE '2025-10-15' - max(usage_date) AS silent_days
FROM daily_usage_logs JOIN $listed_accounts USING (account_id)
WHERE compute_credits_consumed > 0 AND usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-10-15'
GROUP BY account_id, rep_id
HAVING silent_days >= 30
