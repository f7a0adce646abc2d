-- The weeks that touch the year begin on Monday 30 December 2024. Only their days in 2025 count.
WITH weeks AS (
    SELECT number::INT AS week, DATE '2024-12-30' + 7 * number::INT AS week_start,
           greatest(week_start, DATE '2025-01-01') AS first_day, least(week_start + 6, DATE '2025-12-31') AS final_day
    FROM range(53) AS numbers(number)
), contracted AS (
    SELECT account_id, rep_id, week, week_start, final_day,
           final_day - greatest(week_start - 21, DATE '2025-01-01') + 1 AS days,
           nullif(max(included_monthly_compute_credits), 0)::HUGEINT * days AS commitment,
           (sum(annual_commit_dollars) * 100)::HUGEINT AS arr_now,
           nullif(min(annual_commit_dollars)::DECIMAL(30, 2) * 100, 0)::HUGEINT AS arr_first
    FROM contracts
    JOIN weeks ON start_date <= final_day AND end_date >= first_day AND start_date <= end_date
    JOIN $listed_accounts USING (account_id)
    WHERE rep_id IN (SELECT csm_id FROM csm_reps WHERE segment = 'Enterprise')
    GROUP BY account_id, rep_id, week, week_start, final_day
    HAVING sum(annual_commit_dollars) >= 1000000
), used AS (
    SELECT account_id AS used_by, week AS x, sum(cents) AS week_cents, count(*) AS active_days,
           sum(cents) * (105 // any_value(final_day - first_day + 1)) AS y
    FROM $daily_cents JOIN weeks ON usage_date BETWEEN first_day AND final_day
    GROUP BY ALL
), recent_usage AS (
    SELECT account_id, week, count(y) AS n,
           30 * coalesce(sum(week_cents) FILTER (x > week - 4), 0) AS cents,
           coalesce(sum(active_days) FILTER (x > week - 4), 0) AS days_used,
           3000 * (n * sum(x * y) - sum(x) * sum(y)) * n * sign(sum(y)) AS pct,
           7 * (n * sum(x * x) - sum(x) * sum(x)) * abs(sum(y)) AS unit
    FROM contracted LEFT JOIN used ON used_by = account_id AND x BETWEEN week - 16 AND week
    GROUP BY account_id, week
), recent_snapshots AS (
    SELECT account_id, week, count(*) AS snapshots,
           sum(CASE health_color WHEN 'Green' THEN 100 WHEN 'Yellow' THEN 60 ELSE 20 END) AS points
    FROM contracted JOIN health_snapshots USING (account_id)
    WHERE snapshot_date BETWEEN final_day + 1 - days::INT AND final_day
    GROUP BY ALL
), dimensions AS (
    SELECT account_id, week_start, rep_id, arr_now / 100 AS current_arr,
           CASE WHEN commitment IS NULL THEN 0
                WHEN cents * sign(commitment) > 120 * abs(commitment) THEN 8500
                ELSE least(10000, sign(cents * commitment)
                           * ((2000 * abs(cents) + 11 * abs(commitment)) // (22 * abs(commitment))))
           END / 100 AS consumption_score,
           ((20000 * days_used + days) // (2 * days)) / 100 AS deployment_score,
           coalesce((200 * points + snapshots) // (2 * snapshots), 5000) / 100 AS stability_score,
           CASE WHEN arr_first IS NULL THEN 6667
                ELSE least(10000, sign(arr_first) * ((40000 * arr_now + 3 * abs(arr_first)) // (6 * abs(arr_first))))
           END / 100 AS expansion_score,
           (CASE WHEN n < 2 THEN 50 WHEN unit = 0 THEN 0 WHEN pct > 5 * unit THEN 100 WHEN pct > 0 THEN 75
                 WHEN pct > -5 * unit THEN 50 WHEN pct > -15 * unit THEN 25 ELSE 0 END)::DOUBLE AS trend_score
    FROM contracted JOIN recent_usage USING (account_id, week) LEFT JOIN recent_snapshots USING (account_id, week)
), ranked AS (
    SELECT *, list_position(['Healthy', 'Monitor', 'At Risk', 'Critical', 'Churning'], health_status) AS rung
    FROM $health_of_dimensions
)
SELECT * EXCLUDE (rung),
       (health_score::DECIMAL(24, 2) - lag(health_score::DECIMAL(24, 2)) OVER by_week)::DOUBLE AS score_change,
       coalesce(rung > lag(rung) OVER by_week OR score_change <= -5, false) AS early_warning
FROM ranked
WINDOW by_week AS (PARTITION BY account_id ORDER BY week_start)
