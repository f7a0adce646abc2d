WITH failures AS (
    SELECT dq_test AS test_name,
           if(dq_test = 'overlapping_contracts_check', 'contracts', 'daily_usage_logs') AS source_table,
           account_id, usage_date
    FROM $dq_quarantine
    UNION ALL SELECT test_name, source_table, NULL, NULL FROM $dq_null_account_ids
)
SELECT test_name, source_table, account_id, count(*) AS failing_rows,
       min(usage_date) AS first_date, max(usage_date) AS last_date,
       test_name = 'orphaned_usage_check' AND starts_with(account_id, 'GHOST_') AS expected
FROM failures
GROUP BY test_name, source_table, account_id
