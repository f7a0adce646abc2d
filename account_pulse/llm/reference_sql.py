"""DuckDB reference SQL for the corpus queries expressible in SQL. Compares all pairs, so use only on small tables."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT a, target FROM reached JOIN links ON b = doc_id
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

URL_VERDICTS = r"""
WITH site_rules(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT page_id, host, path, site || prefix AS rule, verdict,
           CASE WHEN site IS NOT NULL THEN NULL
                WHEN contains(path, '/wp-login.php') THEN '**/wp-login.php'
                WHEN contains(path, '/wp-admin/') THEN '**/wp-admin/'
                WHEN contains(path, '/checkout/') THEN '**/checkout/'
                WHEN contains(path, '/cgi-bin/') THEN '**/cgi-bin/'
                ELSE [pattern FOR pattern IN ['*betting*', '*casino*', '*-bets.*', '*viagra*', '*poker*', '*pills*',
                                              '*porn*', '*xxx*'] IF host GLOB pattern][1]
           END AS fallback
    FROM urls LEFT JOIN site_rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(fallback IS NULL, 'allow', 'block')) AS verdict, fallback
FROM ruled
"""
