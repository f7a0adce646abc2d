WITH weeks AS (
    SELECT DATE '2024-12-30' + 7 * number::INT AS week_start FROM range(53) AS numbers(number)
), counts AS (
    SELECT week_start,
           (SELECT count(DISTINCT csm_id) FROM csm_actions SEMI JOIN csm_reps USING (csm_id)
            WHERE action_date BETWEEN week_start AND week_start + 6) AS active_reps,
           (SELECT count(*) FROM csm_reps) AS total_reps
    FROM weeks
)
SELECT *, active_reps / nullif(total_reps, 0) AS adoption_rate,
       10 * active_reps >= 7 * nullif(total_reps, 0) AS meets_target
FROM counts
