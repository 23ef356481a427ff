"""Brute-force DuckDB reference implementations of the corpus queries, used by the tests to verify results."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASED = f"translate({{text}}, '{ascii_uppercase}', '{ascii_lowercase}')"

# Computes each id's degree and connected component from `ids(id)` and the symmetric edge list `links(id, other)`.
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM ids
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other),
components AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id)
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS.format(text="text")}) AS size FROM documents)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
firsts AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS first_id
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(first_id < page_id, 'revisit', 'response') AS record_type,
       if(first_id < page_id, first_id, NULL) AS refers_to, NULL::VARCHAR AS problem
FROM firsts
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END),
{_COMPONENTS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""

COMMON_LINE_REMOVAL = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split),
keyed AS (
    SELECT *, {_LOWERCASED.format(text="trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))")} AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

TEXT_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, {_WORDS.format(text=_LOWERCASED.format(text="text"))} AS parts FROM documents),
words AS (SELECT id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place, len(parts) AS n FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR place + 4 <= n),
ids AS (SELECT id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (id) GROUP BY id),
meetings AS (
    SELECT a.id, b.id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT meetings.id, other FROM meetings JOIN ids a ON a.id = meetings.id JOIN ids b ON b.id = other
    WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)),
{_COMPONENTS}
SELECT id AS doc_id, n_shingles, component_id, n_links FROM ids JOIN components USING (id)
"""
