SELECT count(*) FILTER (status = 'PASS') AS passed, count(*) FILTER (status = 'FLAGGED') AS flagged,
       count(*) FILTER (status = 'FAIL') AS failed, failed = 0 AS safe_to_run
FROM $dq_verdicts
