WITH dimensions AS $dimension_scores
SELECT account_id, month_start, health_score, health_status,
       scored.* EXCLUDE (account_id, month_start, health_score, health_status), industry, rep_id
FROM $health_of_dimensions AS scored JOIN $listed_accounts USING (account_id)
