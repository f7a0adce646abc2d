WITH proposal AS (
    SELECT rep_id AS csm_id, month_start,
           count(*) FILTER (arr < 250000) AS excluded_accounts,
           count(*) FILTER (arr < 250000 AND score < 50) AS excluded_at_risk,
           coalesce(sum(arr) FILTER (arr < 250000), 0)::DOUBLE AS excluded_arr,
           sum((score * 100)::HUGEINT * (arr * 100)::HUGEINT) FILTER (arr >= 250000) AS n,
           sum((arr * 100)::HUGEINT) FILTER (arr >= 250000) AS d,
           sign(n) * ((2 * abs(n) + d) // (2 * d)) / 100 AS proposed_score
    FROM $scored_book
    GROUP BY rep_id, month_start
)
SELECT csm_id, month_start, excluded_accounts, excluded_at_risk, excluded_arr,
       health_score AS current_score, proposed_score, payout_pct AS current_payout_pct,
       (CASE WHEN proposed_score >= 80 THEN 100 WHEN proposed_score >= 65 THEN 85
             WHEN proposed_score >= 50 THEN 70 WHEN proposed_score < 50 THEN 50 END)::BIGINT AS proposed_payout_pct
FROM $compensation_tier JOIN proposal USING (csm_id, month_start)
