SELECT row_number() OVER (ORDER BY board.list_position) AS list_position, csm_id,
       CASE WHEN csm_name <> '' THEN csm_name ELSE csm_id END AS display_name, * EXCLUDE (list_position, csm_id)
FROM $rep_leaderboard AS board
WHERE region = 'EMEA' AND segment = 'Enterprise'
