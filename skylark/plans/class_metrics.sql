-- Per model and class: precision, recall and F1 (0 for 0/0).
WITH a AS (SELECT model, label AS class, count(*) AS n_actual, count(*) FILTER (WHERE label = prediction) AS tp
           FROM holdout_scores GROUP BY ALL),
p AS (SELECT model, prediction AS class, count(*) AS n_predicted FROM holdout_scores GROUP BY ALL),
j AS (SELECT coalesce(a.model, p.model) AS model, coalesce(a.class, p.class) AS class,
             coalesce(tp, 0) AS tp, coalesce(n_actual, 0) AS n_actual, coalesce(n_predicted, 0) AS n_predicted
      FROM a FULL JOIN p ON a.model = p.model AND a.class = p.class),
m AS (SELECT model, class, CASE WHEN n_predicted > 0 THEN tp / n_predicted ELSE 0.0 END AS precision,
             CASE WHEN n_actual > 0 THEN tp / n_actual ELSE 0.0 END AS recall FROM j)
SELECT model, class, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f
FROM m
