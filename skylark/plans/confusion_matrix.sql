-- Confusion matrix per model over all pairs of its classes, zero cells included.
WITH classes AS (
    SELECT DISTINCT model, c FROM (SELECT model, label AS c FROM holdout_scores UNION ALL
                                   SELECT model, prediction FROM holdout_scores)
),
counts AS (SELECT model, label AS actual, prediction AS predicted, count(*) AS n FROM holdout_scores GROUP BY ALL)
SELECT a.model, a.c AS actual, p.c AS predicted, coalesce(counts.n, 0) AS n
FROM classes a JOIN classes p ON a.model = p.model
LEFT JOIN counts ON counts.model = a.model AND counts.actual = a.c AND counts.predicted = p.c
