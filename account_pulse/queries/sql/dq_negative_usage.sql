SELECT 'negative_consumption_check' AS test_name, *, 'The credits are negative' AS failure_reason
FROM $usage_rows
WHERE compute_credits_consumed < 0
