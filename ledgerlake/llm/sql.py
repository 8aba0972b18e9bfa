"""Brute-force DuckDB reference queries that define the expected results of the corpus queries."""

REPEATED_PASSAGES = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ),
    windows AS (
        SELECT *, if(count() OVER ahead = 35, md5(string_agg(word, ' ') OVER ahead), NULL) AS run
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    ),
    judged AS (
        SELECT *, run IS NOT NULL AND count() OVER (PARTITION BY run) > 1 AS recurs FROM windows
    ),
    covered AS (
        SELECT *,
            bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count() FILTER (goes) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM texts LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""

SHINGLE_COMPONENTS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
        QUALIFY place = 1 OR count() OVER ahead = 3
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS size
        FROM texts LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id
    ),
    shared AS (
        SELECT one.doc_id, two.doc_id AS other, count() AS common
        FROM shingles one
        JOIN shingles two ON one.shingle = two.shingle AND one.doc_id <> two.doc_id
        GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT shared.doc_id, other
        FROM shared JOIN sizes one USING (doc_id) JOIN sizes two ON other = two.doc_id
        WHERE 100 * common >= 90 * (one.size + two.size - common)
    ),
    reached AS (
        SELECT doc_id, doc_id AS member FROM texts
        UNION
        SELECT reached.doc_id, other FROM reached JOIN links ON member = links.doc_id
    )
    SELECT doc_id, size AS n_shingles, min(member) AS component_id
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY doc_id, size
"""
