"""Brute-force DuckDB reference queries, used to test the operators that SQL can express."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, shingles FROM (
        SELECT doc_id, list_distinct([
            array_to_string(words[i:i + 4], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))
        ]) AS shingles FROM split
    )
), held AS MATERIALIZED (
    SELECT doc_id, size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""

# A 13-token window with at most three substitutions always contains a matching trigram.
BENCHMARK_CONTAMINATION = r"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS found FROM documents
), items AS MATERIALIZED (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS wanted,
        least(len(wanted), 13) AS width
    FROM (SELECT DISTINCT item_id, text FROM benchmark) WHERE len(wanted) >= 8
), alignments AS (
    SELECT DISTINCT doc_id, item_id, place - item_place AS shift
    FROM (
        SELECT doc_id, generate_subscripts(found, 1) AS place,
            unnest([found[i:i + 2] FOR i IN range(1, len(found) - 1)]) AS run FROM docs
    ) JOIN (
        SELECT item_id, generate_subscripts(wanted, 1) AS item_place,
            unnest([wanted[i:i + 2] FOR i IN range(1, len(wanted) - 1)]) AS run FROM items
    ) USING (run)
), windows AS (
    SELECT doc_id, item_id, width,
        len([i FOR i IN range(low, low + width) IF found[i + shift] != wanted[i]]) AS differing
    FROM alignments JOIN docs USING (doc_id) JOIN items USING (item_id),
        unnest(generate_series(
            greatest(1, 1 - shift), least(len(wanted), len(found) - shift) - width + 1
        )) AS starts(low)
), findings AS (
    SELECT doc_id, count(DISTINCT item_id) AS n_items, min(differing)::INTEGER AS substitutions
    FROM windows WHERE differing <= if(width = 13, 3, 0) GROUP BY doc_id
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items, substitutions
FROM documents LEFT JOIN findings USING (doc_id)
"""
