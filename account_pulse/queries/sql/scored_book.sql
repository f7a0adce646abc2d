-- The account scores with the month's revenue, and both as exact decimals.
SELECT scores.*, current_arr, health_score::DECIMAL(19, 2) AS score, current_arr::DECIMAL(19, 2) AS arr
FROM $account_scores_monthly AS scores JOIN $active_contracts_monthly USING (account_id, month_start)
