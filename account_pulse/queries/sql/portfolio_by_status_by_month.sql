WITH statuses AS (
    SELECT month_start, health_status, count(*) AS n, sum(round(health_score * 100)::HUGEINT) AS hundredths,
           count(*) FILTER (health_score < 50) AS accounts_at_risk,
           count(*) FILTER (health_status = 'Churning') AS churning
    FROM $account_scores_monthly
    GROUP BY ALL
)
SELECT month_start, row_number() OVER (PARTITION BY month_start ORDER BY n DESC, health_status) AS list_position,
       health_status, n AS total_accounts,
       sign(hundredths) * ((abs(hundredths) + 5 * n) // (10 * n)) / 10 AS avg_score, accounts_at_risk, churning
FROM statuses
