SELECT * EXCLUDE (included_monthly_compute_credits, first_arr) FROM $ranked_contracts WHERE contract_count > 1
