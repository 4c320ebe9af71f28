WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
    )
), totals AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), judged AS (
    SELECT *, content != '' AND pages >= 3 AND pages / site_pages > 0.01 AS is_removed
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS pages FROM lines) AS counted
    JOIN totals ON counted.source IS NOT DISTINCT FROM totals.source
)
SELECT doc_id, documents.source,
       if(text IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '')) AS text,
       count(line) AS n_lines, count(*) FILTER (is_removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.source, documents.text
