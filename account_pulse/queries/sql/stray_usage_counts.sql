SELECT count(*) AS usage_rows, count(*) FILTER (orphan) AS orphan_rows, count(*) FILTER (future) AS future_rows,
       count(*) FILTER (orphan AND future) AS both_rows
FROM (
    SELECT (account_id IN (SELECT account_id FROM accounts)) IS NOT TRUE AS orphan, year(usage_date) > 2025 AS future
    FROM daily_usage_logs
)
