-- Tokens held by at least 1% of the documents, with their exact document frequency.
WITH msgs AS (
    SELECT DISTINCT "offset", arrival_ts, value, date_trunc('second', arrival_ts) AS doc_second
    FROM text_feed WHERE value IS NOT NULL
),
docs AS (
    SELECT doc_second, row_number() OVER (ORDER BY doc_second) AS doc_id
    FROM (SELECT DISTINCT doc_second FROM msgs)
),
toks AS (
    SELECT doc_second, unnest(regexp_extract_all(value, '[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+')) AS token FROM msgs
),
counts AS (
    SELECT d.doc_id, t.token, count(*) AS n, sum(count(*)) OVER (PARTITION BY d.doc_id) AS doc_tokens
    FROM toks t JOIN docs d USING (doc_second) GROUP BY d.doc_id, t.token
),
tf AS (SELECT doc_id, token, n / doc_tokens AS tf FROM counts),
stats AS (SELECT token, count(*) AS df, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id FROM tf GROUP BY token)
SELECT token, df AS est_df FROM stats WHERE df >= 0.01 * (SELECT count(*) FROM docs)
