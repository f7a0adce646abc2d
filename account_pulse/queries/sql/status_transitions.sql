WITH steps AS (
    SELECT account_id, month_start, rep_id, lag(month_start) OVER by_month AS previous_month,
           lag(health_status) OVER by_month AS previous_status, health_status,
           lag(health_score) OVER by_month AS previous_score, health_score,
           ['Healthy', 'Monitor', 'At Risk', 'Critical', 'Churning'] AS ladder
    FROM $account_scores_monthly
    WINDOW by_month AS (PARTITION BY account_id ORDER BY month_start)
)
SELECT * EXCLUDE (ladder),
       if(list_position(ladder, health_status) > list_position(ladder, previous_status), 'down', 'up') AS direction,
       previous_status = 'Healthy' AND health_status = 'Monitor' AS healthy_to_monitor
FROM steps
WHERE previous_status <> health_status
