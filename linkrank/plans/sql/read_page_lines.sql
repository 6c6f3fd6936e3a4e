-- Dump lines cut before their first tab, empty ones dropped.
SELECT split_part(html, chr(9), 1) AS html
FROM wiki_pages
WHERE html IS NOT NULL AND split_part(html, chr(9), 1) <> ''
