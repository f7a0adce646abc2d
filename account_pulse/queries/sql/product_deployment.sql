WITH owned AS (
    SELECT DISTINCT account_id, month_start, product_id
    FROM $active_contracts_monthly JOIN product_purchases USING (account_id)
    WHERE purchased_on IS NULL OR purchased_on <= last_day(month_start)
), checked AS (
    SELECT *, EXISTS (
        FROM daily_usage_logs AS used
        WHERE used.account_id = owned.account_id AND used.product_id = owned.product_id
          AND usage_date BETWEEN last_day(month_start) - 29 AND last_day(month_start)
    ) AS in_use
    FROM owned
)
SELECT account_id, month_start, count(product_id) AS products_purchased, count(*) FILTER (in_use) AS products_active,
       coalesce((20000 * products_active + products_purchased) // nullif(2 * products_purchased, 0), 0) / 100
           AS deployment_score
FROM $active_contracts_monthly LEFT JOIN checked USING (account_id, month_start)
GROUP BY account_id, month_start
