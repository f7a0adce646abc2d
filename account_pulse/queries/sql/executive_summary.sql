SELECT month_start, slice_level,
       CASE WHEN slice_level IN ('region', 'region_segment') THEN region END AS region,
       CASE WHEN slice_level IN ('segment', 'region_segment') THEN segment END AS segment,
       count(*) AS total_accounts,
       sum(score)::DOUBLE / count(*) AS mean_score,
       sum(score * arr)::DOUBLE / nullif(sum(arr), 0)::DOUBLE AS weighted_score,
       sum(arr)::DOUBLE AS total_arr,
       coalesce(sum(arr) FILTER (score < 50), 0)::DOUBLE AS arr_at_risk,
       count(*) FILTER (health_status = 'Healthy') AS healthy,
       count(*) FILTER (health_status = 'Monitor') AS monitor,
       count(*) FILTER (health_status = 'At Risk') AS at_risk,
       count(*) FILTER (health_status = 'Critical') AS critical,
       count(*) FILTER (health_status = 'Churning') AS churning
FROM (
    SELECT *, unnest(['all', 'region', 'segment', 'region_segment']) AS slice_level
    FROM $scored_book JOIN csm_reps ON rep_id = csm_id
)
GROUP BY 1, 2, 3, 4
