WITH judged AS (
    SELECT tiers.csm_id, month_start, health_score, payout_pct AS tier_pct,
           CASE WHEN last_day(month_start) <= DATE '2025-01-01' + 89 THEN 'shadow'
                WHEN inherited_on IS NOT NULL THEN 'inherited' ELSE 'score' END AS basis,
           inherited_on, (health_score::DECIMAL(24, 2) - first_score::DECIMAL(24, 2))::DOUBLE AS score_delta
    FROM $compensation_tier AS tiers
    LEFT JOIN $inherited_book_delta AS windows
      ON windows.csm_id = tiers.csm_id AND last_day(month_start) BETWEEN inherited_on AND inherited_on + 179
    QUALIFY row_number() OVER (PARTITION BY tiers.csm_id, month_start ORDER BY inherited_on DESC) = 1
)
SELECT *,
       CASE WHEN basis = 'shadow' THEN 100 WHEN basis = 'score' THEN tier_pct
            WHEN score_delta >= 0 THEN 100 WHEN score_delta >= -5 THEN 85
            WHEN score_delta >= -10 THEN 70 WHEN score_delta < -10 THEN 50 END AS payout_pct,
       payout_pct = 50 AS improvement_plan
FROM judged
