-- The rows of the enclosing statement's table "dimensions", with their health score and status.
SELECT * EXCLUDE (exact), round(exact, 2)::DOUBLE AS health_score,
       CASE WHEN exact >= 80 THEN 'Healthy' WHEN exact >= 65 THEN 'Monitor' WHEN exact >= 50 THEN 'At Risk'
            WHEN exact >= 35 THEN 'Critical' ELSE 'Churning' END AS health_status
FROM (
    SELECT *, 0.25 * consumption_score::DECIMAL(24, 2) + 0.25 * deployment_score::DECIMAL(24, 2)
              + 0.20 * stability_score::DECIMAL(24, 2) + 0.15 * expansion_score::DECIMAL(24, 2)
              + 0.15 * trend_score::DECIMAL(24, 2) AS exact
    FROM dimensions
)
