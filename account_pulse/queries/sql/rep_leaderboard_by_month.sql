SELECT row_number() OVER (PARTITION BY month_start ORDER BY health_score NULLS FIRST, csm_id) AS list_position, *
FROM $rep_scores_monthly
