-- Distinct (label, activity) pairs with their row counts, NULLs included.
SELECT label, activity, count(*) AS n_rows FROM motion_features GROUP BY label, activity
