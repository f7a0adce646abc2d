WITH outcomes(test_name, status, finding_count, subject) AS (
    SELECT 'orphaned_usage_check', 'FAIL', count(*),
           'usage row(s) of unknown accounts that are not expected strays, such as '''
           || array_to_string(list_sort(list(DISTINCT account_id))[:3], ''', ''') || '''.'
    FROM $dq_orphaned_usage WHERE NOT expected
    UNION ALL SELECT 'orphaned_usage_check', 'FLAGGED', count(*), 'usage row(s) of expected stray accounts.'
    FROM $dq_orphaned_usage
    UNION ALL SELECT 'overlapping_contracts_check', 'FAIL', count(DISTINCT account_id),
                     'account(s) with several current contracts but no expansion.'
    FROM $dq_unexplained_overlaps
    UNION ALL SELECT 'overlapping_contracts_check', 'PASS', count(DISTINCT account_id),
                     'account(s) with several current contracts; all expanded.'
    FROM $contract_sequence
    UNION ALL SELECT 'negative_consumption_check', 'FAIL', count(*), 'usage row(s) with negative credits.'
    FROM $dq_negative_usage
    UNION ALL SELECT 'future_usage_check', if(count(*) > 200, 'FAIL', 'FLAGGED'), count(*),
                     'usage row(s) after 2025-12-31' || if(count(*) > 200, '; only 200 are tolerated.', '.')
    FROM $dq_future_usage
    UNION ALL SELECT 'contract_date_usage_check', 'FLAGGED', count(*),
                     'usage row(s) outside their account''s contracts.'
    FROM $dq_usage_outside_contract
    UNION ALL SELECT 'null_account_id_check', 'FAIL', coalesce(sum(n), 0)::BIGINT,
                     'row(s) without an account id: '
                     || string_agg(n || ' in ' || source_table, ', ' ORDER BY source_table) || '.'
    FROM (SELECT source_table, count(*) AS n FROM $dq_null_account_ids GROUP BY ALL)
), decided AS (
    SELECT test_name, if(finding_count = 0, 'PASS', status) AS status, finding_count,
           finding_count || ' ' || if(finding_count = 0, 'findings.', subject) AS detail
    FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY test_name ORDER BY finding_count = 0, outcomes.status <> 'FAIL') = 1
)
SELECT *, bool_and(status <> 'FAIL') OVER () AS safe_to_run FROM decided
