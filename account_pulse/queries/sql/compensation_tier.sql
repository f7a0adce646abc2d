SELECT csm_id, month_start, health_score,
       (CASE WHEN health_score >= 80 THEN 100 WHEN health_score >= 65 THEN 85
             WHEN health_score >= 50 THEN 70 WHEN health_score < 50 THEN 50 END)::BIGINT AS payout_pct,
       health_score < 50 AS improvement_plan
FROM $rep_scores_monthly
