SELECT 'csm_reps' AS table_name, count(*) AS row_count FROM csm_reps
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'contracts', count(*) FROM contracts
UNION ALL SELECT 'daily_usage_logs', count(*) FROM daily_usage_logs
UNION ALL SELECT 'health_snapshots', count(*) FROM health_snapshots
UNION ALL SELECT table_name, row_count FROM $warehouse_scoring_run
UNION ALL SELECT 'excluded_usage', count(*) FROM daily_usage_logs
WHERE (year(usage_date) = 2025 AND account_id IN (SELECT account_id FROM accounts)) IS NOT TRUE
