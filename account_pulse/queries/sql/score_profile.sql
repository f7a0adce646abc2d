SELECT *
FROM (
    SELECT min(health_score) AS min_account_score, max(health_score) AS max_account_score,
           count(*) FILTER (overage_flag) AS overage_account_months,
           count(*) FILTER (anomaly_flag) AS anomaly_account_months
    FROM $account_scores_monthly
)
POSITIONAL JOIN (SELECT count(*) AS flagged_accounts FROM $engagement_trend WHERE anomaly_flag)
POSITIONAL JOIN (
    SELECT min(health_score) AS min_rep_score, max(health_score) AS max_rep_score, avg(arr_at_risk) AS avg_arr_at_risk
    FROM $rep_scores_monthly
)
