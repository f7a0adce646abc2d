WITH stored(table_name, id, control) AS (
    SELECT 'active_contracts_monthly', account_id, current_arr FROM $active_contracts_monthly
    UNION ALL SELECT 'monthly_consumption', account_id, actual_credits_consumed FROM $monthly_consumption
    UNION ALL SELECT 'engagement_trend', account_id, trend_score FROM $engagement_trend
    UNION ALL SELECT 'dimension_scores', account_id, consumption_score FROM $dimension_scores
    UNION ALL SELECT 'account_scores_monthly', account_id, health_score FROM $account_scores_monthly
    UNION ALL SELECT 'rep_scores_monthly', csm_id, health_score FROM $rep_scores_monthly
), tables AS (
    SELECT unnest(['active_contracts_monthly', 'monthly_consumption', 'engagement_trend', 'dimension_scores',
                   'account_scores_monthly', 'rep_scores_monthly']) AS table_name
)
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS id_count,
       coalesce(sum(control::DECIMAL(24, 2)), 0)::DOUBLE AS control_total
FROM tables LEFT JOIN stored USING (table_name)
GROUP BY ALL
