WITH counts AS (
    SELECT health_status, count(*) FILTER (NOT launched) AS before_count, count(*) FILTER (launched) AS after_count,
           count(*) FILTER (renewed AND NOT launched) AS before_kept,
           count(*) FILTER (renewed AND launched) AS after_kept,
           100 * (after_kept * before_count - before_kept * after_count) AS lift,
           nullif(before_count * after_count, 0) AS unit
    FROM (SELECT *, renewal_date >= DATE '2025-10-01' AS launched FROM $renewal_scores)
    GROUP BY health_status
)
SELECT health_status, before_count, after_count,
       before_kept / nullif(before_count, 0) AS before_rate, after_kept / nullif(after_count, 0) AS after_rate,
       lift / unit AS lift_points, CASE WHEN health_status = 'At Risk' THEN lift >= 15 * unit END AS meets_target
FROM counts
