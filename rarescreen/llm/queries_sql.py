"""DuckDB reference implementations of the text queries that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH pages AS (
    SELECT *, coalesce(source, '') AS host, string_split(text, chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, host, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM pages
), bare AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM numbered
), boilerplate AS (
    SELECT host, content
    FROM bare JOIN (SELECT host, count(*) AS total FROM pages GROUP BY host) USING (host)
    WHERE content <> ''
    GROUP BY host, content, total
    HAVING count(DISTINCT doc_id) >= 4 AND count(DISTINCT doc_id) / total > 0.02
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS rest, count(*) AS n_kept
    FROM bare ANTI JOIN boilerplate USING (host, content)
    GROUP BY doc_id
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(len(lines), 0) AS n_lines,
       coalesce(len(lines), 0) - coalesce(n_kept, 0) AS n_lines_removed
FROM pages LEFT JOIN kept USING (doc_id)
"""
