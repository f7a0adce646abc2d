SELECT * EXCLUDE (month_start) FROM $rep_leaderboard_by_month WHERE month_start = DATE '2025-12-01'
