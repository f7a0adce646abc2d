SELECT 'future_usage_check' AS test_name, *,
       'The usage is dated after the end of the reporting period' AS failure_reason
FROM $usage_rows
WHERE year(usage_date) > 2025
