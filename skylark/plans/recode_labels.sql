-- Label codes 1 and 3 swapped.
SELECT window_id, label AS old_label,
       CASE WHEN label = 1 THEN 3 WHEN label = 3 THEN 1 ELSE label END AS label
FROM motion_features
