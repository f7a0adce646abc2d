WITH covered AS (
    SELECT account_id, date_trunc('month', covered_on)::DATE AS month_start, included_monthly_compute_credits AS credits
    FROM contracts
    JOIN generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(covered_on)
      ON covered_on BETWEEN start_date AND end_date
    WHERE credits IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, covered_on ORDER BY start_date DESC, contract_id DESC) = 1
), months AS (
    SELECT account_id, month_start, count(*) AS covered_days, sum(credits) AS credit_days FROM covered GROUP BY ALL
), facts AS (
    SELECT *, coalesce(covered_days, 1) AS days, coalesce(cents, 0) * days AS used,
           coalesce(credit_days, committed_monthly_credits) AS promised, nullif(promised, 0) AS commitment
    FROM $account_scores_monthly
    JOIN $active_contracts_monthly USING (account_id, month_start)
    LEFT JOIN $monthly_cents USING (account_id, month_start)
    LEFT JOIN months USING (account_id, month_start)
), dimensions AS (
    SELECT account_id, month_start, promised / days AS committed_credits,
           (used / 100) / commitment AS consumption_ratio,
           used * sign(commitment) > 120 * abs(commitment) AS overage_flag,
           CASE WHEN commitment IS NULL THEN 0
                WHEN used * sign(commitment) > 120 * abs(commitment) THEN 8500
                ELSE least(10000, sign(used * commitment)
                           * ((2000 * abs(used) + 11 * abs(commitment)) // (22 * abs(commitment))))
           END / 100 AS consumption_score,
           deployment_score, stability_score, expansion_score, trend_score, health_score AS standard_score
    FROM facts
)
SELECT account_id, month_start, committed_credits, consumption_ratio, overage_flag, consumption_score,
       health_score, health_status, standard_score
FROM $health_of_dimensions
