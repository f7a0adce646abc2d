WITH labelled AS $renewal_scores,
counts AS (
    SELECT threshold, count(*) FILTER (renewed) AS renewed_above, count(*) FILTER (NOT renewed) AS lost_above,
           (SELECT nullif(count(*), 0) FROM labelled WHERE renewed) AS all_renewed,
           (SELECT nullif(count(*), 0) FROM labelled WHERE NOT renewed) AS all_lost
    FROM range(101) AS thresholds(threshold) LEFT JOIN labelled ON health_score >= threshold
    GROUP BY threshold
)
SELECT threshold, renewed_above, lost_above,
       renewed_above / nullif(renewed_above + lost_above, 0) AS precision_rate,
       renewed_above / all_renewed AS recall_rate,
       (renewed_above * all_lost - lost_above * all_renewed) / (all_renewed * all_lost) AS separation,
       separation IS NOT NULL AND row_number() OVER (ORDER BY separation DESC, threshold) = 1 AS is_best
FROM counts
