WITH everyone AS (
    SELECT count(*) AS n, sum(round(health_score * 100)::HUGEINT) AS hundredths,
           count(*) FILTER (health_status NOT IN ('Healthy', 'Monitor')) AS accounts_below_65,
           count(*) FILTER (health_status = 'Churning') AS churning_accounts
    FROM $account_scores_monthly
    WHERE month_start = DATE '2025-12-01'
)
SELECT n AS total_accounts,
       coalesce(sign(hundredths) * ((abs(hundredths) + 5 * n) // (10 * n)) / 10, 0) AS portfolio_score,
       coalesce((SELECT avg_score FROM $portfolio_by_status WHERE list_position = 1), 0) AS largest_status_score,
       accounts_below_65, churning_accounts
FROM everyone
