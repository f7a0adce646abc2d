WITH decided AS (
    SELECT account_id, renewal_date, max(renewed) AS renewed FROM renewals WHERE renewed IS NOT NULL GROUP BY ALL
)
SELECT *
FROM decided JOIN $point_in_time_scores USING (account_id)
WHERE renewal_date - last_day(month_start) >= 90
QUALIFY month_start = max(month_start) OVER (PARTITION BY account_id, renewal_date)
