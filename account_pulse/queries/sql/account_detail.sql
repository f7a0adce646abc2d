SELECT * EXCLUDE (month_start) FROM $account_detail_by_month WHERE month_start = DATE '2025-12-01' ORDER BY account_id
