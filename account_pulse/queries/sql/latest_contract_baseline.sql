SELECT account_id, month_start, contract_id, start_date,
       included_monthly_compute_credits AS latest_commitment,
       max(included_monthly_compute_credits) OVER (PARTITION BY account_id, month_start) AS largest_commitment,
       latest_commitment IS DISTINCT FROM largest_commitment AS differs
FROM $contract_months
QUALIFY row_number() OVER (PARTITION BY account_id, month_start ORDER BY start_date DESC, contract_id DESC) = 1
