WITH everything(source_table, record_id, account_id) AS (
    SELECT 'contracts', contract_id, account_id FROM contracts
    UNION ALL SELECT 'daily_usage_logs', log_id, account_id FROM daily_usage_logs
    UNION ALL SELECT 'accounts', NULL, account_id FROM accounts
    UNION ALL SELECT 'health_snapshots', NULL, account_id FROM health_snapshots
)
SELECT 'null_account_id_check' AS test_name, source_table, record_id, 'The row has no account id' AS failure_reason
FROM everything
WHERE account_id IS NULL
