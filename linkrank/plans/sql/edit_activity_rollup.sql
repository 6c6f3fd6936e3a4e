-- Edits by namespace, UTC day and kind of editor, with all subtotals.
WITH first_delivery AS (
    SELECT * FROM page_revisions
    QUALIFY row_number() OVER (
        PARTITION BY rev_id
        ORDER BY received_at, page_id NULLS FIRST, ns NULLS FIRST, title NULLS FIRST, rev_ts NULLS FIRST,
                 editor NULLS FIRST, minor NULLS FIRST, comment NULLS FIRST, text NULLS FIRST) = 1
),
edits AS (
    SELECT ns, CAST(rev_ts AT TIME ZONE 'UTC' AS DATE) AS day,
           CASE WHEN editor IS NULL THEN 'anonymous' ELSE 'registered' END AS editor_kind, page_id, editor
    FROM first_delivery
)
SELECT ns, day, editor_kind, count(*) AS edits, count(DISTINCT page_id) AS pages, count(DISTINCT editor) AS editors
FROM edits
GROUP BY CUBE (ns, day, editor_kind)
