-- TF-IDF with the document frequency and the number of documents as they stood after each document.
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
held AS (SELECT doc_id, token, n / doc_tokens AS tf, row_number() OVER (PARTITION BY token ORDER BY doc_id) AS df FROM counts)
SELECT doc_id, token, tf, df, log10(doc_id / df) AS idf, tf * log10(doc_id / df) AS tfidf FROM held
