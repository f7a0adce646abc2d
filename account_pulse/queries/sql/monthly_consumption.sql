SELECT account_id, month_start, cents / 100 AS actual_credits_consumed, active_days FROM $monthly_cents
