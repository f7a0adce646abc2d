-- The current contracts in each account's order, beside its previous and its first contract.
SELECT * REPLACE (annual_commit_dollars::DOUBLE AS annual_commit_dollars),
       row_number() OVER in_order AS contract_rank,
       count(*) OVER (PARTITION BY account_id) AS contract_count,
       (lag(annual_commit_dollars) OVER in_order)::DOUBLE AS prev_arr,
       lag(start_date) OVER in_order AS prev_start,
       (first_value(annual_commit_dollars) OVER in_order)::DOUBLE AS first_arr
FROM contracts
WHERE account_id IS NOT NULL AND end_date >= DATE '2025-01-01'
WINDOW in_order AS (
    PARTITION BY account_id ORDER BY start_date NULLS FIRST, annual_commit_dollars NULLS FIRST, contract_id
)
