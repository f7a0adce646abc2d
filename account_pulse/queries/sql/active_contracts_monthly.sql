SELECT account_id, month_start,
       max(included_monthly_compute_credits) AS committed_monthly_credits,
       min(annual_commit_dollars) AS original_arr,
       coalesce(sum(annual_commit_dollars::DECIMAL(18, 2)), 0)::DOUBLE AS current_arr,
       count(*) AS contract_count,
       count(*) > 1 AS has_expansion
FROM $contract_months
GROUP BY ALL
