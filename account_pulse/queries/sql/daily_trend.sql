WITH points AS (
    SELECT account_id, usage_date - DATE '2025-01-01' AS x, cents AS y
    FROM $usage_cents SEMI JOIN accounts USING (account_id)
    WHERE year(usage_date) = 2025
), lines AS (
    SELECT account_id, count(*) AS n, sum(y) AS total,
           if(n < 7, 0, n * sum(x * y) - sum(x) * total) AS rise,
           greatest(n * sum(x * x) - sum(x) * sum(x), 1) AS run,
           100 * rise * n * sign(total) AS pct, run * abs(total) AS unit
    FROM points
    GROUP BY account_id
)
SELECT account_id, n AS log_rows, (total / 100) / n AS avg_daily, (rise / 100) / run AS slope_per_day,
       (CASE WHEN total = 0 THEN 50 WHEN pct > 5 * unit THEN 100 WHEN pct > 0 THEN 75
             WHEN pct > -5 * unit THEN 50 WHEN pct > -15 * unit THEN 25 ELSE 0 END)::DOUBLE AS raw_trend_score
FROM lines
