-- Per activity: each model's F1 on decoded rows and its rank (ties share a rank).
WITH d AS (SELECT model, CASE WHEN model IN ('decision_tree', 'random_forest') THEN
        CASE label WHEN 0 THEN 'walk' WHEN 1 THEN 'run' WHEN 2 THEN 'stand' END
     WHEN model = 'logistic_regression' THEN
        CASE label WHEN 1 THEN 'run' WHEN 2 THEN 'walk' WHEN 3 THEN 'stand' END END AS actual, CASE WHEN model IN ('decision_tree', 'random_forest') THEN
        CASE prediction WHEN 0 THEN 'walk' WHEN 1 THEN 'run' WHEN 2 THEN 'stand' END
     WHEN model = 'logistic_regression' THEN
        CASE prediction WHEN 1 THEN 'run' WHEN 2 THEN 'walk' WHEN 3 THEN 'stand' END END AS predicted FROM holdout_scores),
a AS (SELECT model, actual AS activity, count(*) AS n_actual, count(*) FILTER (WHERE actual = predicted) AS tp
      FROM d GROUP BY ALL),
p AS (SELECT model, predicted AS activity, count(*) AS n_predicted FROM d GROUP BY ALL),
j AS (SELECT coalesce(a.model, p.model) AS model, coalesce(a.activity, p.activity) AS activity,
             coalesce(tp, 0) AS tp, coalesce(n_actual, 0) AS n_actual, coalesce(n_predicted, 0) AS n_predicted
      FROM a FULL JOIN p ON a.model = p.model AND a.activity = p.activity),
m AS (SELECT model, activity, CASE WHEN n_predicted > 0 THEN tp / n_predicted ELSE 0.0 END AS pr,
             CASE WHEN n_actual > 0 THEN tp / n_actual ELSE 0.0 END AS re FROM j WHERE activity IS NOT NULL),
f AS (SELECT activity, model, CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0.0 END AS f1 FROM m)
SELECT activity, model, f1, (rank() OVER (PARTITION BY activity ORDER BY f1 DESC))::INTEGER AS rank FROM f
