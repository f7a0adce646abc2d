WITH flags AS (
    SELECT rep_id, (
        SELECT min(action_date) FROM csm_actions AS actions
        WHERE actions.account_id = moves.account_id AND action_date >= last_day(month_start)
    ) - last_day(month_start) AS days
    FROM $status_transitions AS moves
    WHERE previous_status IN ('Healthy', 'Monitor') AND health_status IN ('At Risk', 'Critical', 'Churning')
)
SELECT rep_id, count(*) AS flag_count, count(days) AS answered_count, sum(days) / count(days) AS mean_days,
       mean_days < 14 AS meets_target
FROM flags
GROUP BY rep_id
