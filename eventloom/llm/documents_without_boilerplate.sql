-- Each document without its source's common lines, in DuckDB SQL with no thought for scale.
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines,
           list_sort(list_distinct([
               nullif(trim(line, ' ' || chr(9) || chr(13)), '')
               FOR line IN string_split(coalesce(text, ''), chr(10))
           ])) AS contents
    FROM documents
), distinct_pages AS (
    SELECT source, contents, count(*) OVER (PARTITION BY source) AS total
    FROM split GROUP BY source, contents
), frequent AS (
    SELECT source, content
    FROM (SELECT source, total, unnest(contents) AS content FROM distinct_pages)
    GROUP BY source, total, content
    HAVING count(*) >= 4 AND count(*) / total > 0.02
), cleaned AS (
    SELECT doc_id, split.source, lines,
           [line FOR line IN lines
            IF NOT coalesce(list_contains(listed, trim(line, ' ' || chr(9) || chr(13))), false)] AS kept
    FROM split
    LEFT JOIN (SELECT source, list(content) AS listed FROM frequent GROUP BY source) AS lists
        ON split.source IS NOT DISTINCT FROM lists.source
)
SELECT doc_id, source,
       CASE WHEN lines IS NOT NULL THEN coalesce(array_to_string(kept, chr(10)), '') END AS text,
       coalesce(len(lines) - len(kept), 0) AS lines_dropped
FROM cleaned
