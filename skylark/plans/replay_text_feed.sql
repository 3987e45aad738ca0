-- 1,000-line chunks of the distinct non-NULL messages in offset order.
WITH m AS (SELECT DISTINCT "offset" FROM text_feed WHERE value IS NOT NULL),
n AS (SELECT "offset", (row_number() OVER (ORDER BY "offset") - 1) // 1000 AS chunk FROM m)
SELECT chunk, count(*) AS n_lines, min("offset") AS first_offset, max("offset") AS last_offset FROM n GROUP BY chunk
