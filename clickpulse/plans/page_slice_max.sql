-- Largest page id of each slice.
WITH p AS (SELECT DISTINCT page_id FROM visit_actions WHERE page_id IS NOT NULL),
n AS (SELECT page_id, row_number() OVER (ORDER BY page_id) - 1 AS pos, count(*) OVER () AS n FROM p),
s AS (SELECT CAST(pos AS BIGINT) AS pos, CAST(((pos + 1) * 4 - 1) // n AS INTEGER) AS slice, page_id FROM n)
SELECT slice, max(page_id) AS max_page FROM s GROUP BY slice
