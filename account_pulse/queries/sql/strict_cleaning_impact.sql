WITH kept AS $strict_clean_usage,
strictly AS (
    WITH daily_usage_logs AS (SELECT * FROM kept)
    SELECT * FROM $account_scores_monthly
)
SELECT account_id, month_start, standard.health_score AS standard_score, strictly.health_score AS strict_score,
       standard.health_status AS standard_status, strictly.health_status AS strict_status
FROM $account_scores_monthly AS standard JOIN strictly USING (account_id, month_start)
WHERE standard_score <> strict_score OR standard_status <> strict_status
