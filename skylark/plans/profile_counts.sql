-- Rows of the feature table and values present (not NULL, not NaN) in every column.
SELECT 'window_id' AS column_name, count(*) AS n_rows, count(window_id) AS n_present FROM motion_features UNION ALL
SELECT 'x_mean', count(*), count(CASE WHEN lower(CAST(x_mean AS VARCHAR)) NOT IN ('nan', '-nan') THEN 1 END) FROM motion_features UNION ALL
SELECT 'y_mean', count(*), count(CASE WHEN lower(CAST(y_mean AS VARCHAR)) NOT IN ('nan', '-nan') THEN 1 END) FROM motion_features UNION ALL
SELECT 'z_mean', count(*), count(CASE WHEN lower(CAST(z_mean AS VARCHAR)) NOT IN ('nan', '-nan') THEN 1 END) FROM motion_features UNION ALL
SELECT 'x_sd', count(*), count(CASE WHEN lower(CAST(x_sd AS VARCHAR)) NOT IN ('nan', '-nan') THEN 1 END) FROM motion_features UNION ALL
SELECT 'y_sd', count(*), count(CASE WHEN lower(CAST(y_sd AS VARCHAR)) NOT IN ('nan', '-nan') THEN 1 END) FROM motion_features UNION ALL
SELECT 'z_sd', count(*), count(CASE WHEN lower(CAST(z_sd AS VARCHAR)) NOT IN ('nan', '-nan') THEN 1 END) FROM motion_features UNION ALL
SELECT 'label', count(*), count(label) FROM motion_features UNION ALL
SELECT 'activity', count(*), count(activity) FROM motion_features UNION ALL
SELECT 'position', count(*), count(position) FROM motion_features UNION ALL
SELECT 'subject', count(*), count(subject) FROM motion_features
