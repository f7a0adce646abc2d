WITH amounts AS (
    SELECT account_id, month_start, health_status,
           sum(annual_commit_dollars::DECIMAL(18, 2))
               FILTER (last_day(month_start) BETWEEN start_date AND end_date) AS opening,
           coalesce(sum(annual_commit_dollars::DECIMAL(18, 2))
                        FILTER (DATE '2025-12-31' BETWEEN start_date AND end_date), 0) AS closing
    FROM $point_in_time_scores JOIN contracts USING (account_id)
    WHERE last_day(month_start) < DATE '2025-12-31'
    GROUP BY account_id, month_start, health_status
    HAVING opening > 0
)
SELECT month_start, health_status, count(*) AS account_count, count(*) FILTER (closing <= 0) AS lost_accounts,
       sum(opening)::DOUBLE AS opening_arr,
       sum(greatest(closing - opening, 0))::DOUBLE AS expansion_arr,
       sum(if(closing > 0, greatest(opening - closing, 0), 0))::DOUBLE AS contraction_arr,
       sum(if(closing <= 0, opening - closing, 0))::DOUBLE AS lost_arr,
       sum(closing)::DOUBLE AS closing_arr,
       closing_arr / opening_arr AS net_retention, lost_accounts / account_count AS churn_rate
FROM amounts
GROUP BY month_start, health_status
