-- The top 300 state rows matched to their distinct titles.
WITH state AS (
WITH f AS (
  SELECT string_split(line, chr(9)) AS p FROM rank_state
), v AS (
  SELECT p[1] AS f0, p[2] AS f1, p[3] AS f2 FROM f WHERE len(p) = 3
), t AS (
  SELECT CASE WHEN regexp_full_match(f0, '[+-]?[0-9]+') THEN TRY_CAST(f0 AS BIGINT) END AS page_id,
         f1, f2,
         list_transform(regexp_extract_all(f1, '\(([+-]?[0-9]+)\)', 1), lambda x: TRY_CAST(x AS BIGINT)) AS items
  FROM v
)
SELECT page_id,
       CASE WHEN f1 = '' THEN NULL WHEN f1 = '{}' THEN []::BIGINT[] ELSE items END AS links,
       CASE WHEN f2 = '' THEN NULL ELSE CAST(TRY_CAST(f2 AS FLOAT) AS DOUBLE) END AS pagerank
FROM t
WHERE page_id IS NOT NULL
  AND (f1 = '' OR f1 = '{}' OR (regexp_full_match(f1, '\{\([+-]?[0-9]+\)(,\([+-]?[0-9]+\))*\}')
                                AND list_count(items) = len(items)))
  AND (f2 = '' OR regexp_full_match(f2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
), titles AS (
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM title_lines)
SELECT TRY_CAST(p[1] AS BIGINT) AS page_id, NULLIF(p[2], '') AS title
FROM f
WHERE len(p) = 2 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
)
, top AS (
  SELECT * FROM (
    SELECT page_id, pagerank,
           row_number() OVER (ORDER BY pagerank DESC NULLS LAST, page_id) AS position
    FROM state) WHERE position <= 300)
SELECT DISTINCT t.title, top.pagerank, top.position
FROM top JOIN (SELECT DISTINCT page_id, title FROM titles) t ON t.page_id = top.page_id
