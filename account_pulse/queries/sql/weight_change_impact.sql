WITH reweighted AS (
    SELECT *, 0.20 * consumption_score::DECIMAL(24, 2) + 0.20 * deployment_score::DECIMAL(24, 2)
              + 0.15 * stability_score::DECIMAL(24, 2) + 0.15 * expansion_score::DECIMAL(24, 2)
              + 0.30 * trend_score::DECIMAL(24, 2) AS exact,
           CASE WHEN exact >= 80 THEN 'Healthy' WHEN exact >= 65 THEN 'Monitor' WHEN exact >= 50 THEN 'At Risk'
                WHEN exact >= 35 THEN 'Critical' ELSE 'Churning' END AS proposed_status
    FROM $scored_book
), proposal AS (
    SELECT rep_id AS csm_id, month_start,
           sum((round(exact, 2) * 100)::HUGEINT * (arr * 100)::HUGEINT) AS n, nullif(sum((arr * 100)::HUGEINT), 0) AS d,
           sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) / 100 AS proposed_score,
           count(*) FILTER (proposed_status <> health_status) AS accounts_changing_status
    FROM reweighted
    GROUP BY rep_id, month_start
)
SELECT csm_id, month_start, health_score AS current_score, proposed_score, payout_pct AS current_payout_pct,
       (CASE WHEN proposed_score >= 80 THEN 100 WHEN proposed_score >= 65 THEN 85
             WHEN proposed_score >= 50 THEN 70 WHEN proposed_score < 50 THEN 50 END)::BIGINT AS proposed_payout_pct,
       accounts_changing_status
FROM $compensation_tier JOIN proposal USING (csm_id, month_start)
