SELECT * EXCLUDE (month_start) FROM $portfolio_by_status_by_month WHERE month_start = DATE '2025-12-01'
