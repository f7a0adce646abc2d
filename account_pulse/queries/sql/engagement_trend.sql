WITH points AS (
    SELECT account_id, month(month_start) - 1 AS x, cents AS y FROM $monthly_cents
), lines AS (
    SELECT account_id, count(*) AS n, sum(y) AS total,
           n * sum(x * y) - sum(x) * total AS rise,
           n * sum(x * x) - sum(x) * sum(x) AS run,
           coalesce(sum(y) FILTER (x = 0), 0) AS january
    FROM points
    GROUP BY account_id
), growth AS (
    -- Slope over mean in percent is pct / unit, and unit is positive where that is defined.
    SELECT *, 100 * rise * n * sign(total) AS pct, run * abs(total) AS unit,
           CASE WHEN january < 0 AND n > 1 THEN 0 ELSE january END AS opening
    FROM lines
)
SELECT account_id,
       (rise / 100) / nullif(run, 0) AS slope_per_month,
       (total / 100) / n AS avg_monthly,
       (opening / 100) / (nullif(total, 0) / 100) AS m1_share,
       10 * opening * sign(total) > 7 * abs(nullif(total, 0)) AS anomaly_flag,
       (CASE WHEN unit = 0 THEN 0 WHEN pct > 5 * unit THEN 100 WHEN pct > 0 THEN 75
             WHEN pct > -5 * unit THEN 50 WHEN pct > -15 * unit THEN 25 ELSE 0 END)::DOUBLE AS raw_trend_score,
       CASE WHEN anomaly_flag THEN raw_trend_score / 2 ELSE raw_trend_score END AS trend_score
FROM growth
