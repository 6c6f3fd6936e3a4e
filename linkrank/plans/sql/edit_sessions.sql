-- Sessions of each named editor: runs with at most thirty minutes between edits.
WITH revs AS (
  SELECT rev_id, page_id, ns, title, timezone('UTC', rev_ts) AS rev_ts,
         timezone('UTC', received_at) AS received_at, editor, minor, comment, text, deliveries
  FROM (
    SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY received_at, page_id, ns, title, rev_ts, editor NULLS FIRST,
                                          minor, comment NULLS FIRST, text NULLS FIRST) AS _k,
           count(*) OVER (PARTITION BY rev_id) AS deliveries
    FROM page_revisions) WHERE _k = 1
)
, s AS (SELECT editor, rev_id, rev_ts, page_id,
               lag(rev_ts) OVER (PARTITION BY editor ORDER BY rev_ts, rev_id) AS prev_ts
        FROM revs WHERE editor IS NOT NULL)
, n AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(rev_ts) - epoch_us(prev_ts) > 1800000000
                            THEN 1 ELSE 0 END)
                   OVER (PARTITION BY editor ORDER BY rev_ts, rev_id ROWS UNBOUNDED PRECEDING) AS session
        FROM s)
SELECT editor, min(rev_ts) AS session_start, max(rev_ts) AS session_end, count(*) AS edits,
       count(DISTINCT page_id) AS pages
FROM n GROUP BY editor, session
