SELECT account_id, coalesce(cents, 0) / 100 / 12 AS avg_monthly_credits, max_commitment
FROM $largest_commitments LEFT JOIN $lifetime_cents USING (account_id)
WHERE coalesce(cents, 0) > 12 * 120 * max_commitment::HUGEINT
