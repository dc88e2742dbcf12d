"""Reference DuckDB SQL queries that the tests use to verify the deduplication jobs."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words), 2))) AS place FROM worded)
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) AS one
    JOIN (shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS reaches FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = reaches
)
SELECT doc_id, n_shingles, min(reaches) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""
