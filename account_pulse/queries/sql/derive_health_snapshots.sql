WITH account_days AS (
    SELECT account_id, coalesce(max_commitment, 1000)::HUGEINT AS commitment,
           unnest((SELECT list(day) FROM $reporting_days)) AS usage_date
    FROM $listed_accounts LEFT JOIN $largest_commitments USING (account_id)
)
SELECT CASE WHEN commitment <= 0 THEN 'Red' WHEN 30 * cents >= 80 * commitment THEN 'Green'
            WHEN 30 * cents >= 50 * commitment THEN 'Yellow' ELSE 'Red' END AS health_color,
       account_id, usage_date AS snapshot_date, coalesce(cents, 0) / 100 AS compute_credits_consumed
FROM account_days LEFT JOIN $daily_cents USING (account_id, usage_date)
