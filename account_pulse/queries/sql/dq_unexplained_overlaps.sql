SELECT contract_id, account_id, start_date, end_date, annual_commit_dollars, included_monthly_compute_credits
FROM $ranked_contracts ANTI JOIN $legitimate_expansions USING (account_id)
WHERE contract_count > 1
