-- One row per revision: its first delivery and the number of deliveries.
WITH revs AS (
  SELECT rev_id, page_id, ns, title, timezone('UTC', rev_ts) AS rev_ts,
         timezone('UTC', received_at) AS received_at, editor, minor, comment, text, deliveries
  FROM (
    SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY received_at, page_id, ns, title, rev_ts, editor NULLS FIRST,
                                          minor, comment NULLS FIRST, text NULLS FIRST) AS _k,
           count(*) OVER (PARTITION BY rev_id) AS deliveries
    FROM page_revisions) WHERE _k = 1
)
SELECT * FROM revs
