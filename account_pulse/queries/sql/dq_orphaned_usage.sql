SELECT 'orphaned_usage_check' AS test_name, *, left(account_id, 6) = 'GHOST_' AS expected,
       'The account id is not in the account list' AS failure_reason
FROM $usage_rows ANTI JOIN accounts USING (account_id)
WHERE account_id IS NOT NULL
