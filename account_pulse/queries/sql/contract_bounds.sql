SELECT account_id, min(start_date) AS earliest_start, max(end_date) AS latest_end FROM $ranked_contracts GROUP BY ALL
