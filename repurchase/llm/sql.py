"""DuckDB SQL reference implementations of two corpus queries, used by the tests to validate the Spark jobs."""

SHINGLE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
                                               lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2],
                                                                   words[i + 3], words[i + 4]))) AS shingle
          FROM split WHERE len(words) > 0)),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY 1),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(node) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""
