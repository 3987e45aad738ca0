-- Dense ids of the arrival seconds holding at least one distinct, non-NULL message.
WITH msgs AS (
    SELECT DISTINCT "offset", arrival_ts, value, date_trunc('second', arrival_ts) AS doc_second
    FROM text_feed WHERE value IS NOT NULL
),
docs AS (
    SELECT doc_second, row_number() OVER (ORDER BY doc_second) AS doc_id
    FROM (SELECT DISTINCT doc_second FROM msgs)
)
SELECT d.doc_id, d.doc_second AS second_start, count(*) AS n_lines
FROM msgs m JOIN docs d USING (doc_second)
GROUP BY d.doc_id, d.doc_second
