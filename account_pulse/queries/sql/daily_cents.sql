-- The hundredths of credits per account and day of the reporting year.
SELECT account_id, usage_date, month_start, sum(cents) AS cents
FROM $usage_cents
WHERE account_id IS NOT NULL AND year(usage_date) = 2025
GROUP BY ALL
