SELECT month_start, account_id, company_name, scores.industry, scores.rep_id, health_score, health_status,
       consumption_score, deployment_score, stability_score, expansion_score, trend_score,
       overage_flag, anomaly_flag, contract_overlap_flag, coalesce(largest, 0) AS arr
FROM $account_scores_monthly AS scores
JOIN $listed_accounts USING (account_id)
LEFT JOIN (
    SELECT account_id, max(annual_commit_dollars) AS largest FROM $ranked_contracts GROUP BY ALL
) USING (account_id)
