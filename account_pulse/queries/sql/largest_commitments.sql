-- The largest monthly commitment in any contract of each account.
SELECT account_id, max(included_monthly_compute_credits) AS max_commitment
FROM contracts
WHERE account_id IS NOT NULL
GROUP BY ALL
