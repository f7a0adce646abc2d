-- The columns by which the quality checks show a usage row.
SELECT log_id, account_id, usage_date, compute_credits_consumed::DOUBLE AS compute_credits_consumed
FROM daily_usage_logs
