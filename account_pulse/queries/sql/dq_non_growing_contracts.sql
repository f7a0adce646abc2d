SELECT 'overlapping_contracts_check' AS test_name, account_id, contract_id, start_date, annual_commit_dollars,
       prev_arr AS prior_contract_arr,
       'A contract added during the period is no larger than the one before it' AS failure_reason
FROM $ranked_contracts
WHERE contract_rank > 1 AND start_date > DATE '2025-01-01' AND annual_commit_dollars <= coalesce(prev_arr, 0)
