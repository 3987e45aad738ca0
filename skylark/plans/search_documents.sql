-- The ten documents with the highest TF-IDF cosine to each passage.
WITH doc_tokens AS (
    SELECT doc_id, token, count(*) AS n
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+')) AS token FROM documents)
    GROUP BY doc_id, token
),
item_tokens AS (
    SELECT item_id, token, count(*) AS n
    FROM (SELECT item_id, unnest(regexp_extract_all(text, '[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+')) AS token FROM benchmark)
    GROUP BY item_id, token
),
idf AS (
    SELECT token, log10((SELECT count(*) FROM documents WHERE text IS NOT NULL) / count(*)) AS idf FROM doc_tokens GROUP BY token
),
doc_weights AS (SELECT doc_id, token, n / sum(n) OVER (PARTITION BY doc_id) * idf AS w FROM doc_tokens JOIN idf USING (token)),
item_weights AS (SELECT item_id, token, n * idf AS w FROM item_tokens JOIN idf USING (token)),
doc_norms AS (SELECT doc_id, sqrt(sum(w * w)) AS norm FROM doc_weights GROUP BY doc_id HAVING norm > 0),
item_norms AS (SELECT item_id, sqrt(sum(w * w)) AS norm FROM item_weights GROUP BY item_id HAVING norm > 0),
scores AS (
    SELECT i.item_id, d.doc_id, sum(i.w * d.w) / any_value(i_n.norm * d_n.norm) AS score
    FROM item_weights i JOIN doc_weights d USING (token)
    JOIN item_norms i_n ON i_n.item_id = i.item_id JOIN doc_norms d_n ON d_n.doc_id = d.doc_id
    GROUP BY i.item_id, d.doc_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id) AS rank FROM scores WHERE score > 0
)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 10
