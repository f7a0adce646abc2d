WITH portfolio AS (
    SELECT account_id, month_start, current_arr,
           (median(current_arr::DECIMAL(24, 3)) OVER (PARTITION BY month_start))::DOUBLE AS median_arr
    FROM $active_contracts_monthly SEMI JOIN accounts USING (account_id)
)
SELECT * FROM portfolio SEMI JOIN $shelfware_accounts USING (account_id) WHERE current_arr > median_arr
