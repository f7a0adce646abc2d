-- Every usage row with its credits in whole hundredths, null counting as 0, for exact arithmetic.
SELECT account_id, usage_date, date_trunc('month', usage_date)::DATE AS month_start,
       (coalesce(compute_credits_consumed, 0)::DECIMAL(30, 2) * 100)::HUGEINT AS cents
FROM daily_usage_logs
