-- The account list without drafts and repeats.
SELECT DISTINCT * FROM accounts WHERE account_id IS NOT NULL
