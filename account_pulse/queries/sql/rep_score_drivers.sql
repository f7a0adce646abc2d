-- Revenue is in cents and scores are in hundredths, so that each dimension is rounded once, in whole numbers.
WITH scores AS (
    UNPIVOT (SELECT account_id, month_start, rep_id AS csm_id, (arr * 100)::HUGEINT AS cents,
                    consumption_score, deployment_score, stability_score, expansion_score
             FROM $scored_book)
    ON COLUMNS('_score') INTO NAME dimension VALUE points
), weights(dimension, percent) AS (
    VALUES ('consumption_score', 25), ('deployment_score', 25), ('stability_score', 20), ('expansion_score', 15)
), moves AS (
    SELECT later.csm_id, later.month_start, later.dimension, count(earlier.points) AS continuing,
           coalesce(sum(percent * later.cents * round(100 * (later.points - earlier.points))::HUGEINT), 0) AS n,
           nullif(100 * sum(later.cents), 0) AS d,
           sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS hundredths
    FROM scores AS later
    JOIN weights ON weights.dimension = later.dimension
    LEFT JOIN scores AS earlier ON earlier.account_id = later.account_id AND earlier.dimension = later.dimension
                               AND last_day(earlier.month_start) + 1 = later.month_start
    GROUP BY later.csm_id, later.month_start, later.dimension
), reps AS $rep_scores_monthly,
changes AS (
    SELECT later.csm_id, later.month_start, round(100 * (later.health_score - earlier.health_score))::HUGEINT AS change
    FROM reps AS later
    JOIN reps AS earlier ON earlier.csm_id = later.csm_id AND last_day(earlier.month_start) + 1 = later.month_start
    WHERE change IS NOT NULL
)
SELECT csm_id, month_start, change / 100 AS score_change, max(continuing) AS continuing_accounts,
       sum(hundredths) FILTER (dimension = 'consumption_score') / 100 AS consumption_points,
       sum(hundredths) FILTER (dimension = 'deployment_score') / 100 AS deployment_points,
       sum(hundredths) FILTER (dimension = 'stability_score') / 100 AS stability_points,
       sum(hundredths) FILTER (dimension = 'expansion_score') / 100 AS expansion_points,
       (change - sum(hundredths)) / 100 AS mix_points
FROM changes JOIN moves USING (csm_id, month_start)
GROUP BY csm_id, month_start, change
