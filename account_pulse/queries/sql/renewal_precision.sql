SELECT count(*) AS renewal_count, count(*) FILTER (renewed) AS renewed_count,
       count(*) FILTER (health_score >= 80) AS predicted_count,
       count(*) FILTER (health_score >= 80 AND renewed) AS predicted_renewed,
       predicted_renewed / nullif(predicted_count, 0) AS precision_rate,
       10 * predicted_renewed >= 7 * nullif(predicted_count, 0) AS meets_target,
       CASE WHEN count(DISTINCT health_score) > 1 AND count(DISTINCT renewed) > 1
            THEN corr(health_score, renewed::INT) END AS correlation
FROM $renewal_scores
