"""Brute-force DuckDB reference queries that define the expected results of the corpus jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents
), places AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS length
    FROM places WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, coalesce(length = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run), false) AS is_repeat FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM repeats
), totals AS (
    SELECT row_id, count(*) FILTER (is_removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM marked GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, list_distinct([
        array_to_string(words[i : i + 2], ' ') FOR i IN range(1, 1 + greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM texts
), postings AS (
    SELECT row_id, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_id, b.row_id, a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
), classes AS (
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN classes USING (doc_id)
"""
