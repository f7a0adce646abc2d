-- The log rows and hundredths of credits of each account up to the end of the reporting year.
SELECT account_id, count(*) AS log_rows, sum(cents) AS cents
FROM $usage_cents
WHERE year(usage_date) <= 2025
GROUP BY ALL
