SELECT account_id, count(*) AS contract_count
FROM contracts
WHERE account_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
