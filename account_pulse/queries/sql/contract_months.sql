SELECT contracts.* REPLACE (annual_commit_dollars::DOUBLE AS annual_commit_dollars), month_start
FROM contracts JOIN $reporting_months ON start_date <= month_end AND end_date >= month_start
WHERE account_id IS NOT NULL
