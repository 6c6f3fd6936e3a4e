-- Revisions whose title differs from the previous revision of the page.
WITH revs AS (
  SELECT rev_id, page_id, ns, title, timezone('UTC', rev_ts) AS rev_ts,
         timezone('UTC', received_at) AS received_at, editor, minor, comment, text, deliveries
  FROM (
    SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY received_at, page_id, ns, title, rev_ts, editor NULLS FIRST,
                                          minor, comment NULLS FIRST, text NULLS FIRST) AS _k,
           count(*) OVER (PARTITION BY rev_id) AS deliveries
    FROM page_revisions) WHERE _k = 1
)
, s AS (SELECT page_id, rev_id, rev_ts, title,
               lag(title) OVER (PARTITION BY page_id ORDER BY rev_ts, rev_id) AS old_title FROM revs)
SELECT page_id, rev_id, rev_ts, old_title, title AS new_title
FROM s WHERE old_title IS NOT NULL AND old_title <> title
