WITH records(view_name, month_start, score, fields) AS (
    SELECT 'account_detail', month_start, health_score, to_json(record) FROM $account_detail_by_month AS record
    UNION ALL
    SELECT 'rep_leaderboard', month_start, health_score, to_json(record) FROM $rep_leaderboard_by_month AS record
    UNION ALL
    SELECT 'portfolio_by_status', month_start, avg_score, to_json(record) FROM $portfolio_by_status_by_month AS record
)
SELECT view_name, month_start, count(*) AS record_count, coalesce(sum(score::DECIMAL(24, 2)), 0)::DOUBLE AS score_total,
       sum(len([name FOR name IN json_keys(fields) IF (fields ->> name) IS NULL]))::BIGINT AS null_fields
FROM records
GROUP BY ALL
