-- Revisions that put a page back to an earlier text, and the latest revision with that text.
WITH first_delivery AS (
    SELECT * FROM page_revisions
    QUALIFY row_number() OVER (
        PARTITION BY rev_id
        ORDER BY received_at, page_id NULLS FIRST, ns NULLS FIRST, title NULLS FIRST, rev_ts NULLS FIRST,
                 editor NULLS FIRST, minor NULLS FIRST, comment NULLS FIRST, text NULLS FIRST) = 1
),
numbered AS (
    SELECT page_id, rev_id, text, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts, rev_id) AS n
    FROM first_delivery WHERE text IS NOT NULL
),
earlier AS (
    SELECT page_id, rev_id, n, lag(rev_id) OVER same_text AS restored_rev, lag(n) OVER same_text AS restored_n
    FROM numbered WINDOW same_text AS (PARTITION BY page_id, text ORDER BY n)
)
SELECT page_id, rev_id, restored_rev, n - restored_n - 1 AS reverted
FROM earlier WHERE restored_n < n - 1
