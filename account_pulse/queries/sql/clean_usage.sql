SELECT log_id, account_id, usage_date, compute_credits_consumed::DOUBLE AS compute_credits_consumed, product_id
FROM daily_usage_logs
WHERE year(usage_date) = 2025 AND account_id IN (SELECT account_id FROM accounts)
