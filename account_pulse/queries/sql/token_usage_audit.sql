SELECT account_id, month_start, count(*) AS active_days,
       count(*) FILTER (30 * cents < 2 * committed_monthly_credits::HUGEINT) AS token_days,
       100 * token_days / day(last_day(month_start)) AS deployment_points
FROM $daily_cents JOIN $active_contracts_monthly USING (account_id, month_start)
WHERE committed_monthly_credits > 0 AND account_id IN (SELECT account_id FROM accounts)
GROUP BY account_id, month_start
HAVING token_days > 0
