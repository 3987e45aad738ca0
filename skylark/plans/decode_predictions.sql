-- Labels and predictions as activity names under each model's encoding.
SELECT window_id, model, CASE WHEN model IN ('decision_tree', 'random_forest') THEN
        CASE label WHEN 0 THEN 'walk' WHEN 1 THEN 'run' WHEN 2 THEN 'stand' END
     WHEN model = 'logistic_regression' THEN
        CASE label WHEN 1 THEN 'run' WHEN 2 THEN 'walk' WHEN 3 THEN 'stand' END END AS actual,
       CASE WHEN model IN ('decision_tree', 'random_forest') THEN
        CASE prediction WHEN 0 THEN 'walk' WHEN 1 THEN 'run' WHEN 2 THEN 'stand' END
     WHEN model = 'logistic_regression' THEN
        CASE prediction WHEN 1 THEN 'run' WHEN 2 THEN 'walk' WHEN 3 THEN 'stand' END END AS predicted,
       (CASE WHEN model IN ('decision_tree', 'random_forest') THEN
        CASE label WHEN 0 THEN 'walk' WHEN 1 THEN 'run' WHEN 2 THEN 'stand' END
     WHEN model = 'logistic_regression' THEN
        CASE label WHEN 1 THEN 'run' WHEN 2 THEN 'walk' WHEN 3 THEN 'stand' END END) = (CASE WHEN model IN ('decision_tree', 'random_forest') THEN
        CASE prediction WHEN 0 THEN 'walk' WHEN 1 THEN 'run' WHEN 2 THEN 'stand' END
     WHEN model = 'logistic_regression' THEN
        CASE prediction WHEN 1 THEN 'run' WHEN 2 THEN 'walk' WHEN 3 THEN 'stand' END END) AS correct
FROM holdout_scores
