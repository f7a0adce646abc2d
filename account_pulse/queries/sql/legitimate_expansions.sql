SELECT account_id, first_arr, count(*) AS expansion_count,
       arg_min(start_date, contract_rank) AS expansion_start,
       arg_min(annual_commit_dollars, contract_rank) AS expansion_arr
FROM $ranked_contracts
WHERE contract_rank > 1 AND start_date > DATE '2025-01-01' AND annual_commit_dollars > first_arr
GROUP BY ALL
