WITH options(filter_name, option_value) AS (
    SELECT 'region', region FROM $rep_leaderboard UNION SELECT 'industry', industry FROM $account_detail
)
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value) AS list_position
FROM options
WHERE option_value <> ''
