"""Reference implementations of the exact reports in plain DuckDB SQL.

The queries are written for clarity rather than scale, and the tests check the reports against them.
They expect each table to be registered as a view of the same name.
"""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_LEAKS_SQL = rf"""
WITH
texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(10, len(words)) AS width
    FROM benchmark
),
windows AS (
    SELECT item_id, width, array_to_string(words[i:i + width - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(i)
    WHERE width > 0
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS i,
           unnest([array_to_string(words[j:j + width - 1], ' ')
                   FOR j IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id))) AS item_ids
    FROM phrases JOIN windows USING (phrase), unnest(range(i, i + width)) AS covered(word)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[i:i + 2], ' ')
                          FOR i IN range(1, greatest(len(words) - 1, 2))
                          IF len(words) > 0]) AS members
    FROM texts
),
holdings AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM holdings one JOIN holdings other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(members) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""
