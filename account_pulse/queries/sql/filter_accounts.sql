SELECT row_number() OVER (ORDER BY account_id) AS list_position, account_id,
       CASE WHEN company_name <> '' THEN company_name ELSE account_id END AS display_name,
       industry, health_score, health_status, consumption_score, deployment_score, trend_score, arr,
       overage_flag, anomaly_flag, count(*) OVER () AS total_matches
FROM $account_detail
WHERE health_status = 'Churning' AND industry = 'Software'
QUALIFY list_position <= 100
