SELECT account_id, m01 AS first_month_credits, m02 AS second_month_credits
FROM $monthly_usage_pivot
WHERE m01::DECIMAL(24, 2) > 50 * m02::DECIMAL(24, 2)
