"""Reference DuckDB SQL that tests use to compute the expected result of a corpus query."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
sized AS (SELECT *, least(len(words), 10) AS width FROM items WHERE len(words) > 0),
item_windows AS (
    SELECT item_id, unnest([
        array_to_string(words[place : place + width - 1], ' ')
        FOR place IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM sized
),
doc_words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM doc_words
),
doc_windows AS (
    SELECT doc_id, place, width, array_to_string(words[:width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM sized) ON width <= len(words)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM doc_windows JOIN item_windows USING (passage)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""
