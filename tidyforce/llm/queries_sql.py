"""DuckDB equivalents of the ``queries`` that can be expressed in SQL."""

NEAR_COPY_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingled AS (
    SELECT doc_id, unnest(list_distinct([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 3, 2))
    ])) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled),
link AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT link.doc_id, other FROM link JOIN reached ON reached.doc_id = link.partner
)
SELECT doc_id, (SELECT count(*) FROM shingled WHERE doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH page AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place:place + 4])::INTEGER + 1]
           FOR place IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(page_id = min(page_id) OVER equal, 'response', 'revisit') AS record_type,
       nullif(min(page_id) OVER equal, page_id) AS refers_to
FROM page WINDOW equal AS (PARTITION BY payload)
"""
