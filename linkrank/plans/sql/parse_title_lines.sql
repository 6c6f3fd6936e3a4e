-- Typed (page_id, title) rows from the valid lines of title_lines.
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM title_lines)
SELECT TRY_CAST(p[1] AS BIGINT) AS page_id, NULLIF(p[2], '') AS title
FROM f
WHERE len(p) = 2 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
