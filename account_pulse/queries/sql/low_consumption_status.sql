SELECT health_status, count(*) AS account_months FROM $account_scores_monthly WHERE consumption_score < 5 GROUP BY ALL
