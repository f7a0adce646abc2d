WITH everything(table_name, key, content, link) AS (
    SELECT 'csm_reps', csm_id, to_json(csm_reps), NULL FROM csm_reps
    UNION ALL SELECT 'accounts', account_id, to_json(accounts), rep_id FROM accounts
    UNION ALL SELECT 'contracts', contract_id, to_json(contracts), account_id FROM contracts
    UNION ALL SELECT 'daily_usage_logs', log_id,
                     json_array(account_id, usage_date, compute_credits_consumed, product_id), account_id
    FROM daily_usage_logs
    UNION ALL SELECT 'health_snapshots', snapshot_date || account_id, to_json(health_snapshots), account_id
    FROM health_snapshots
), per_key AS (
    SELECT table_name, key, count(*) AS copies, count(DISTINCT content::VARCHAR) AS versions,
           count(*) FILTER (link IS NOT NULL AND if(
               table_name = 'accounts',
               link NOT IN (SELECT csm_id FROM csm_reps),
               link NOT IN (SELECT account_id FROM $listed_accounts)
           )) AS dangling
    FROM everything
    GROUP BY table_name, key
), tables AS (
    SELECT unnest(['csm_reps', 'accounts', 'contracts', 'daily_usage_logs', 'health_snapshots']) AS table_name
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) FILTER (copies > 1) AS repeated_keys,
       count(key) FILTER (versions > 1) AS conflicting_keys,
       coalesce(sum(dangling), 0)::BIGINT AS dangling_rows
FROM tables LEFT JOIN per_key USING (table_name)
GROUP BY ALL
