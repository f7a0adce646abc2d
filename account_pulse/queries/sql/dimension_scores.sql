-- (2 * n + d) // (2 * d) is n / d rounded half up, in whole numbers.
WITH stability AS (
    SELECT account_id, date_trunc('month', snapshot_date)::DATE AS month_start, count(*) AS snapshots,
           sum(CASE health_color WHEN 'Green' THEN 100 WHEN 'Yellow' THEN 60 ELSE 20 END) AS points
    FROM health_snapshots
    GROUP BY ALL
), facts AS (
    SELECT *, coalesce(cents, 0) AS used, nullif(committed_monthly_credits, 0)::HUGEINT AS commitment,
           day(last_day(month_start)) AS days,
           round(current_arr * 100)::HUGEINT AS arr_now, nullif(round(original_arr * 100), 0)::HUGEINT AS arr_first
    FROM $active_contracts_monthly
    LEFT JOIN $monthly_cents USING (account_id, month_start)
    LEFT JOIN stability USING (account_id, month_start)
    LEFT JOIN $engagement_trend USING (account_id)
)
SELECT account_id, month_start,
       CASE WHEN commitment IS NULL THEN 0
            WHEN used * sign(commitment) > 120 * abs(commitment) THEN 8500
            ELSE least(10000, sign(used * commitment)
                       * ((2000 * abs(used) + 11 * abs(commitment)) // (22 * abs(commitment))))
       END / 100 AS consumption_score,
       ((20000 * coalesce(active_days, 0) + days) // (2 * days)) / 100 AS deployment_score,
       coalesce((200 * points + snapshots) // (2 * snapshots), 5000) / 100 AS stability_score,
       CASE WHEN arr_first IS NULL THEN 6667
            ELSE least(10000, sign(arr_now * arr_first)
                       * ((40000 * abs(arr_now) + 3 * abs(arr_first)) // (6 * abs(arr_first))))
       END / 100 AS expansion_score,
       coalesce(trend_score, 50) AS trend_score,
       used * sign(commitment) > 120 * abs(commitment) AS overage_flag,
       coalesce(anomaly_flag, false) AS anomaly_flag,
       has_expansion AS contract_overlap_flag,
       (used / 100) / commitment AS consumption_ratio
FROM facts
