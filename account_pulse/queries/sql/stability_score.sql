WITH points AS (
    SELECT account_id, date_trunc('month', snapshot_date)::DATE AS month_start, count(*) AS n,
           20 * n + 80 * count(*) FILTER (health_color = 'Green')
                  + 40 * count(*) FILTER (health_color = 'Yellow') AS total
    FROM health_snapshots
    WHERE account_id IS NOT NULL AND year(snapshot_date) = 2025
    GROUP BY 1, 2
)
SELECT account_id, month_start, ((200 * total + n) // (2 * n)) / 100 AS stability_score FROM points
