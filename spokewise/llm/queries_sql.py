"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} FROM documents),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
        array_to_string(words[start : start + 12], ' ') AS passage
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS start
        FROM (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} FROM benchmark) WHERE len(words) > 0
    )
),
passages AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([array_to_string(words[n : n + size - 1], ' ')
            FOR n IN generate_series(1, len(words) - size + 1)]) AS passage
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

WARC_ROUND_TRIP = """
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        min(page_id) OVER (PARTITION BY payload) AS first_id,
        payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)"""

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents
)
WINDOW copies AS (PARTITION BY normalised)"""
