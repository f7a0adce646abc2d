SELECT 'contract_date_usage_check' AS test_name, used.*,
       CASE WHEN bounds.account_id IS NULL THEN 'No active contract found for this account'
            WHEN usage_date < earliest_start THEN 'Usage before contract start date'
            WHEN usage_date > latest_end THEN 'Usage after contract end date' END AS failure_reason
FROM $usage_rows AS used LEFT JOIN $contract_bounds AS bounds ON used.account_id = bounds.account_id
WHERE year(usage_date) = 2025 AND failure_reason IS NOT NULL
