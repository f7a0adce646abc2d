WITH weak AS (
    SELECT *, [0.25 * (100 - consumption_score::DECIMAL(24, 2)), 0.25 * (100 - deployment_score::DECIMAL(24, 2)),
               0.20 * (100 - stability_score::DECIMAL(24, 2)), 0.15 * (100 - expansion_score::DECIMAL(24, 2)),
               0.15 * (100 - trend_score::DECIMAL(24, 2))] AS losses
    FROM $account_scores_monthly
), playbook(health_status, renewal_risk, recommended_action) AS (
    VALUES ('Monitor', 'Moderate', '30-day check-in'), ('At Risk', 'High', '60-day recovery plan'),
           ('Critical', 'Very High', 'Executive engagement'), ('Churning', 'Imminent', 'Immediate escalation')
)
SELECT account_id, month_start, rep_id,
       row_number() OVER (PARTITION BY rep_id, month_start ORDER BY health_score, account_id) AS queue_position,
       health_score, health_status, renewal_risk, recommended_action,
       ['consumption', 'deployment', 'stability', 'expansion', 'trend'][list_position(losses, list_max(losses))]
           AS lagging_dimension,
       list_max(losses)::DOUBLE AS points_lost
FROM weak JOIN playbook USING (health_status)
