"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_BARE_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_BARE_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_BARE_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, words[i:i + n - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS i FROM items WHERE n > 0)),
places AS (
    SELECT doc_id, i, words[i:i + n - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS i
          FROM docs, (SELECT DISTINCT n FROM windows))),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::TEXT)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(i, i + n)) AS word
          FROM places JOIN windows USING (passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)"""

NEAREST_VECTORS = """
WITH levels AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS level
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.level * c.level)::BIGINT AS score
    FROM levels q JOIN levels c ON q.axis = c.axis AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5"""

JACCARD_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i:i + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS i
          FROM docs WHERE len(words) > 0)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY here, there, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS here FROM docs
    UNION SELECT doc_id, there FROM reached JOIN links USING (here))
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(here) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
GROUP BY doc_id"""

REPEATED_PASSAGES = """
WITH docs AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
windows AS (
    SELECT doc_id, i, hex(data[i:i]) AS byte, data[i:i + 49] AS content
    FROM (SELECT *, unnest(range(1, octet_length(data) + 1)) AS i FROM docs)),
judged AS (
    SELECT doc_id, i, byte,
        octet_length(content) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS cut
    FROM judged),
marked AS (
    SELECT *, cut AND NOT lag(cut, 1, false) OVER (PARTITION BY doc_id ORDER BY i) AS opens
    FROM covered)
SELECT doc_id, count(i) AS n_bytes, count(*) FILTER (cut) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY i) FILTER (NOT cut), ''))) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc_id)
GROUP BY doc_id"""
