-- Each document's text without the lines that ten or more sources share.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, text, string_split(text, chr(10)) AS parts
    FROM documents
),
lines AS (
    SELECT doc, source, number, line, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc, source, unnest(parts) AS line, unnest(range(len(parts))) AS number
        FROM docs
        WHERE text <> ''
    )
),
boilerplate AS (
    SELECT content FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT source) >= 10
),
cleaned AS (
    SELECT
        doc,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (b.content IS NULL), '') AS text,
        count(*) AS n_lines,
        count(b.content) AS n_removed
    FROM lines LEFT JOIN boilerplate AS b ON lines.content = b.content
    GROUP BY doc
)
SELECT
    doc_id,
    coalesce(cleaned.text, docs.text) AS text,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed, 0) AS n_removed
FROM docs LEFT JOIN cleaned USING (doc)
