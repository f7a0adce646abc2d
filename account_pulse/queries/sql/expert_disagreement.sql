SELECT month_start, count(*) AS review_count,
       count(*) FILTER (expert_at_risk AND health_score >= 50) AS expert_only,
       count(*) FILTER (NOT expert_at_risk AND health_score < 50) AS score_only,
       (expert_only + score_only) / review_count AS disagreement_rate,
       10 * (expert_only + score_only) < 3 * review_count AS meets_target
FROM (SELECT DISTINCT *, date_trunc('month', review_date)::DATE AS month_start FROM expert_reviews)
JOIN $account_scores_monthly USING (account_id, month_start)
WHERE expert_at_risk IS NOT NULL
GROUP BY month_start
