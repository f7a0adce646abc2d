WITH members(cohort, account_id) AS (
    SELECT 'shelfware', account_id FROM $shelfware_accounts
    UNION ALL SELECT 'spike_drop', account_id FROM $spike_drop_accounts
    UNION ALL SELECT 'overage', account_id FROM $consistent_overage_accounts
    UNION ALL SELECT 'expansion', account_id FROM $legitimate_expansions
)
SELECT coalesce(cohort, 'other') AS cohort, health_status, count(*) AS account_months,
       count(DISTINCT account_id) AS account_count, sum(score)::DOUBLE / count(*) AS mean_score,
       count(*) FILTER (overage_flag) AS overage_months, count(*) FILTER (anomaly_flag) AS anomaly_months
FROM $scored_book LEFT JOIN members USING (account_id)
GROUP BY ALL
