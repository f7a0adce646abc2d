WITH handovers AS (
    SELECT DISTINCT csm_id, inherited_on FROM book_assignments SEMI JOIN csm_reps USING (csm_id)
    WHERE inherited_on IS NOT NULL
)
SELECT handovers.csm_id, inherited_on, count(month_start) AS months_scored,
       min(month_start) AS first_month, max(month_start) AS last_month,
       arg_min(health_score, month_start) AS first_score, arg_max(health_score, month_start) AS last_score,
       CASE WHEN months_scored > 1
            THEN (last_score::DECIMAL(24, 2) - first_score::DECIMAL(24, 2))::DOUBLE END AS score_delta,
       year(inherited_on) = 2025 AND year(inherited_on + 179) = 2025 AS window_complete
FROM handovers
LEFT JOIN $rep_scores_monthly AS scores
  ON scores.csm_id = handovers.csm_id AND health_score IS NOT NULL
 AND last_day(month_start) BETWEEN inherited_on AND inherited_on + 179
GROUP BY handovers.csm_id, inherited_on
