WITH sums AS (
    SELECT csm_id, month_start, csm_name, region, segment,
           sum((score * 100)::HUGEINT * (arr * 100)::HUGEINT) AS n, nullif(sum((arr * 100)::HUGEINT), 0) AS d,
           count(*) AS total_accounts,
           count(*) FILTER (score < 50) AS accounts_at_risk,
           count(*) FILTER (health_status = 'Churning') AS accounts_churning,
           round(sum(arr))::DOUBLE AS total_arr,
           round(coalesce(sum(arr) FILTER (score < 50), 0))::DOUBLE AS arr_at_risk,
           count(*) FILTER (overage_flag) AS upsell_opportunities,
           count(*) FILTER (anomaly_flag) AS anomaly_accounts
    FROM $scored_book JOIN csm_reps ON rep_id = csm_id
    GROUP BY ALL
)
SELECT csm_id, month_start, csm_name, region, segment,
       sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) / 100 AS health_score,
       total_accounts, accounts_at_risk, accounts_churning, total_arr, arr_at_risk, upsell_opportunities,
       anomaly_accounts
FROM sums
