SELECT test_name AS dq_test, log_id, account_id, usage_date, compute_credits_consumed
FROM (
    FROM $dq_orphaned_usage
    UNION ALL BY NAME FROM $dq_negative_usage
    UNION ALL BY NAME FROM $dq_future_usage
    UNION ALL BY NAME FROM $dq_usage_outside_contract
)
UNION ALL BY NAME
SELECT 'overlapping_contracts_check' AS dq_test, * FROM $dq_unexplained_overlaps
