SELECT used.*
FROM $clean_usage AS used JOIN $contract_bounds USING (account_id)
WHERE coalesce(compute_credits_consumed, 0) >= 0
  AND usage_date BETWEEN coalesce(earliest_start, usage_date) AND latest_end
