-- The hundredths of credits, the log rows and the active days per known account and month.
SELECT account_id, month_start, sum(cents) AS cents, count(*) AS log_rows, count(DISTINCT usage_date) AS active_days
FROM $usage_cents
WHERE year(usage_date) = 2025 AND account_id IN (SELECT account_id FROM accounts)
GROUP BY ALL
