-- By brute force: every covered day is listed, and consecutive days share their island number.
WITH days AS (
    SELECT account_id, start_date + step::INT AS day, count(*) AS covering, count(*) FILTER (step = 0) AS opened
    FROM (SELECT *, unnest(range(end_date - start_date + 1)) AS step FROM contracts WHERE account_id IS NOT NULL)
    GROUP BY ALL
), spans AS (
    SELECT account_id, min(day) AS span_start, max(day) AS span_end,
           sum(opened)::BIGINT AS contract_count, max(covering) AS peak_contracts
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY account_id ORDER BY day))::INT AS island FROM days)
    GROUP BY account_id, island
), followed AS (
    SELECT *, lead(span_start) OVER (PARTITION BY account_id ORDER BY span_start) AS next_start FROM spans
)
SELECT * EXCLUDE (next_start), next_start - span_end - 1 AS gap_days,
       CASE WHEN next_start IS NOT NULL THEN (
           SELECT coalesce(sum(compute_credits_consumed), 0)::DOUBLE
           FROM daily_usage_logs AS used
           WHERE used.account_id = followed.account_id AND usage_date > span_end AND usage_date < next_start
       ) END AS gap_credits
FROM followed
