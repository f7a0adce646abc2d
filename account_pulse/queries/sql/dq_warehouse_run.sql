WITH counts(test_name, failing_rows) AS (
    SELECT 'orphaned_usage_check', count(*) FROM $dq_orphaned_usage WHERE NOT expected
    UNION ALL SELECT 'overlapping_contracts_check', count(*) FROM $dq_non_growing_contracts
    UNION ALL SELECT 'negative_consumption_check', count(*) FROM $dq_negative_usage
    UNION ALL SELECT 'future_usage_check', count(*) FROM $dq_future_usage
    UNION ALL SELECT 'contract_date_usage_check', count(*) FROM $dq_usage_outside_contract
    UNION ALL SELECT 'null_account_id_check', count(*) FROM $dq_null_account_ids
)
SELECT *, failing_rows = 0 AS passed FROM counts
