-- The five most edited pages of each UTC day.
WITH revs AS (
  SELECT rev_id, page_id, ns, title, timezone('UTC', rev_ts) AS rev_ts,
         timezone('UTC', received_at) AS received_at, editor, minor, comment, text, deliveries
  FROM (
    SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY received_at, page_id, ns, title, rev_ts, editor NULLS FIRST,
                                          minor, comment NULLS FIRST, text NULLS FIRST) AS _k,
           count(*) OVER (PARTITION BY rev_id) AS deliveries
    FROM page_revisions) WHERE _k = 1
)
, c AS (SELECT CAST(rev_ts AS DATE) AS day, page_id, count(*) AS edits FROM revs GROUP BY 1, 2)
SELECT day, page_id, edits, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY edits DESC, page_id) AS position FROM c)
WHERE position <= 5
