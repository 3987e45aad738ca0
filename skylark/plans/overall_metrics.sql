-- Micro-averaged precision, recall and F1 per model (all equal to accuracy).
SELECT model, acc AS precision, acc AS recall, acc AS f1
FROM (SELECT model, (count(*) FILTER (WHERE label = prediction)) / count(*) AS acc FROM holdout_scores GROUP BY model)
