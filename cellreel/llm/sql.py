"""DuckDB reference implementations of the corpus queries expressible in SQL. Not built to scale."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE
    split AS (
        SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))])
               AS shingle
        FROM split WHERE len(w) > 0),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 75 * (x.n + y.n - shared)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WINDOWS = (
    "[array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]"
)

BENCHMARK_OVERLAP = f"""
    WITH split AS MATERIALIZED (SELECT doc_id, {_WORDS} AS w FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS w, least(len(w), 13) AS width
              FROM benchmark WHERE width > 0),
    wanted AS (SELECT item, unnest({_WINDOWS}) AS passage FROM items),
    present AS (
        SELECT doc_id, width, unnest({_WINDOWS}) AS passage, unnest(range(len(w))) AS start
        FROM split JOIN (SELECT DISTINCT width FROM items) ON width <= len(w)),
    hits AS (
        SELECT doc_id, item, unnest(range(start, start + width)) AS place
        FROM present JOIN wanted USING (passage))
    SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
