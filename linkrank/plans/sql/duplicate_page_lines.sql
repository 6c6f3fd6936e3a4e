-- Non-empty dump lines that occur at least twice, with their count.
SELECT html, count(*) AS copies
FROM wiki_pages
WHERE html IS NOT NULL AND html <> ''
GROUP BY html
HAVING count(*) >= 2
