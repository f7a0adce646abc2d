WITH scores AS $point_in_time_scores,
logged AS (
    SELECT account_id, date_trunc('month', action_date)::DATE AS month_start, list(action_type) AS types
    FROM csm_actions
    GROUP BY ALL
), moves AS (
    SELECT earlier.health_status AS previous_status, types,
           later.health_score::DECIMAL(24, 2) - earlier.health_score::DECIMAL(24, 2) AS change,
           ['Churning', 'Critical', 'At Risk', 'Monitor', 'Healthy'] AS ladder,
           list_position(ladder, later.health_status) - list_position(ladder, earlier.health_status) AS steps
    FROM scores AS earlier
    LEFT JOIN logged USING (account_id, month_start)
    JOIN scores AS later
      ON earlier.account_id = later.account_id AND last_day(earlier.month_start) + 1 = later.month_start
)
SELECT previous_status,
       CASE WHEN list_contains(types, 'escalated') THEN 'escalated' WHEN list_contains(types, 'acted') THEN 'acted'
            WHEN list_contains(types, 'dismissed') THEN 'dismissed' ELSE 'none' END AS response,
       count(*) AS account_months, sum(change)::DOUBLE / count(*) AS mean_score_change,
       count(*) FILTER (steps > 0) AS improved, count(*) FILTER (steps < 0) AS worsened
FROM moves
GROUP BY ALL
