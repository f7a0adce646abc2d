SELECT account_id,
       (count(*) * sum(cents * cents) - sum(cents) * sum(cents)) / 10000 / (count(*) * count(*)) AS monthly_variance,
       coalesce((max(cents) * count(*) / 100) / (nullif(sum(cents + 100), 0) / 100), 0) AS max_mean_ratio,
       coalesce((first(cents ORDER BY month_start) / 100) / (nullif(sum(cents) + 100, 0) / 100), 0) AS m1_share,
       count(*) FILTER (cents < 100) AS zero_months
FROM $monthly_cents
GROUP BY account_id
HAVING sum(log_rows) >= 7
