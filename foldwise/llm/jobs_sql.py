"""DuckDB reference queries that the tests use to verify the exactly reproducible columns of some corpus jobs."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

ARCHIVED_PAYLOADS = """
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN record_type = 'revisit' THEN last_id END AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        max(page_id) OVER (PARTITION BY payload) AS last_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)"""

BASE_LICENSE_PHRASES = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, place,
        CASE WHEN words[place + 1 : place + 2] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[place + 1 : place + 3] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN words[place + 1 : place + 3] = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM (SELECT *, unnest(range(len(words) + 1)) AS place FROM texts)
)
SELECT doc_id, max(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM places GROUP BY doc_id"""

BENCHMARK_HITS = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, array_to_string(words[place + 1 : place + size], ' ') AS passage
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS place FROM items WHERE size > 0)
),
passages AS (
    SELECT doc_id, place, array_to_string(words[place + 1 : place + size], ' ') AS passage
    FROM (
        SELECT *, unnest(range(len(words) - size + 1)) AS place
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts)
    )
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM passages JOIN windows USING (passage))
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
