-- Zero-based index of each activity by descending frequency, ties by name.
SELECT activity, n_rows, (row_number() OVER (ORDER BY n_rows DESC, activity) - 1)::DOUBLE AS label_index
FROM (SELECT activity, count(*) AS n_rows FROM motion_features WHERE activity IS NOT NULL GROUP BY activity)
