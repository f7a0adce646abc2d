WITH account_days AS (
    SELECT account_id, unnest((SELECT list(day) FROM $reporting_days)) AS usage_date
    FROM (SELECT DISTINCT account_id FROM $monthly_cents)
), series AS (
    SELECT account_id, usage_date, coalesce(cents, 0) AS y,
           usage_date - coalesce(
               max(usage_date) FILTER (cents <> 0) OVER (PARTITION BY account_id ORDER BY usage_date), DATE '2024-12-31'
           ) AS idle_days
    FROM account_days LEFT JOIN $daily_cents USING (account_id, usage_date)
)
SELECT account_id,
       (365 * sum(y * y) - sum(y) * sum(y)) / 10000 / (365 * 365) AS daily_variance,
       coalesce((max(y) * 365 / 100) / (nullif(sum(y + 100), 0) / 100), 0) AS max_mean_ratio,
       coalesce((sum(y) FILTER (month(usage_date) = 1) / 100) / (nullif(sum(y) + 100, 0) / 100), 0) AS m1_share,
       max(idle_days) AS longest_zero_run
FROM series
GROUP BY account_id
