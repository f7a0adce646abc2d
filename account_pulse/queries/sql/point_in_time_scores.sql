WITH dimensions AS (
    SELECT account_id, month_start, consumption_score, deployment_score, stability_score, expansion_score,
           recent.trend_score
    FROM $dimension_scores JOIN $trailing_trend AS recent USING (account_id, month_start)
)
SELECT * FROM $health_of_dimensions
