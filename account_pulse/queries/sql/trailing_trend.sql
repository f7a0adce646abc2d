WITH points AS (
    SELECT months.account_id, months.month_start, usage_date - DATE '2025-01-01' AS x, cents AS y
    FROM $active_contracts_monthly AS months
    LEFT JOIN $daily_cents AS days
      ON days.account_id = months.account_id
     AND usage_date BETWEEN last_day(months.month_start) - 119 AND last_day(months.month_start)
    WHERE months.account_id IN (SELECT account_id FROM accounts)
), lines AS (
    SELECT account_id, month_start, count(y) AS n, sum(y) AS total,
           n * sum(x * y) - sum(x) * total AS rise,
           n * sum(x * x) - sum(x) * sum(x) AS run,
           3000 * rise * n * sign(total) AS pct, run * abs(total) AS unit
    FROM points
    GROUP BY account_id, month_start
)
SELECT account_id, month_start, n AS days_observed, (total / 100) / n AS avg_daily,
       (rise / 100) / nullif(run, 0) AS slope_per_day,
       (CASE WHEN n = 0 THEN 50 WHEN unit = 0 THEN 0 WHEN pct > 5 * unit THEN 100 WHEN pct > 0 THEN 75
             WHEN pct > -5 * unit THEN 50 WHEN pct > -15 * unit THEN 25 ELSE 0 END)::DOUBLE AS trend_score
FROM lines
