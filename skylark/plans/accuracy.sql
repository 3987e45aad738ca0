-- Accuracy and test error per model.
SELECT model, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS n_correct,
       (count(*) FILTER (WHERE label = prediction)) / count(*) AS accuracy,
       1 - (count(*) FILTER (WHERE label = prediction)) / count(*) AS test_error
FROM holdout_scores GROUP BY model
