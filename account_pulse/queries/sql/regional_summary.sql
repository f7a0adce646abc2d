WITH regions AS (
    SELECT region, count(*) AS n, sum(round(coalesce(health_score, 0) * 100)::HUGEINT) AS hundredths,
           sign(hundredths) * ((abs(hundredths) + 5 * n) // (10 * n)) / 10 AS avg_score,
           sum(total_arr) AS total_arr, sum(arr_at_risk) AS arr_at_risk,
           sum(accounts_at_risk)::BIGINT AS accounts_at_risk, sum(upsell_opportunities)::BIGINT AS upsell_opportunities
    FROM $rep_leaderboard
    GROUP BY region
)
SELECT row_number() OVER (ORDER BY avg_score DESC, region NULLS LAST) AS list_position, * EXCLUDE (n, hundredths)
FROM regions
