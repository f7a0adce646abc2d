WITH statuses AS (
    SELECT health_status, count(*) AS n, sum(count(*)) OVER () AS overall
    FROM $account_scores_monthly GROUP BY health_status
)
SELECT row_number() OVER (ORDER BY n DESC, health_status) AS list_position, health_status, n AS account_months,
       ((2000 * n + overall) // (2 * overall)) / 10 AS pct
FROM statuses
