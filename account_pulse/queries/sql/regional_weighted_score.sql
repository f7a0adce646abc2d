SELECT region, month_start, count(*) AS rep_count, sum(total_arr) AS total_arr,
       sum(health_score::DECIMAL(19, 2) * total_arr::DECIMAL(19, 0))::DOUBLE
           / nullif(sum(total_arr) FILTER (health_score IS NOT NULL), 0) AS weighted_score
FROM $rep_scores_monthly
GROUP BY ALL
