WITH lines AS (
    SELECT line_id, file_name, if(ends_with(line_text, chr(13)), left(line_text, -1), line_text) AS line,
           '([^",]*|"(?:[^"]|"")*")' AS field
    FROM usage_csv_lines
), split AS (
    SELECT line_id, file_name, regexp_full_match(line, concat_ws(',', field, field, field, field)) AS well_formed,
           [nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || ',', field || ',', 1)] AS fields
    FROM lines
    WHERE line <> '' AND NOT starts_with(line, 'log_id,')
)
SELECT line_id, file_name,
       CASE WHEN NOT well_formed THEN 'bad_shape'
            WHEN fields[3] IS DISTINCT FROM try_cast(fields[3] AS DATE)::VARCHAR
              OR length(fields[3]) <> 10 THEN 'bad_date'
            WHEN NOT regexp_full_match(fields[4], '-?[0-9]{1,16}(\.[0-9][0-9]?)?') THEN 'bad_number'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN fields[1] END AS log_id,
       CASE WHEN outcome = 'ok' THEN fields[2] END AS account_id,
       CASE WHEN outcome = 'ok' THEN try_cast(fields[3] AS DATE) END AS usage_date,
       CASE WHEN outcome = 'ok' THEN try_cast(fields[4] AS DOUBLE) END AS compute_credits_consumed
FROM split
