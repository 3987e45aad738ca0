-- Rows and present values per column for each activity.
WITH f AS (
    SELECT *, CASE WHEN lower(CAST(x_mean AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE x_mean END AS px_mean,
              CASE WHEN lower(CAST(y_mean AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE y_mean END AS py_mean,
              CASE WHEN lower(CAST(z_mean AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE z_mean END AS pz_mean,
              CASE WHEN lower(CAST(x_sd AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE x_sd END AS px_sd,
              CASE WHEN lower(CAST(y_sd AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE y_sd END AS py_sd,
              CASE WHEN lower(CAST(z_sd AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE z_sd END AS pz_sd
    FROM motion_features
),
long AS (
    SELECT activity, position, 'x_mean' AS feature, px_mean AS value FROM f UNION ALL
    SELECT activity, position, 'y_mean', py_mean FROM f UNION ALL
    SELECT activity, position, 'z_mean', pz_mean FROM f UNION ALL
    SELECT activity, position, 'x_sd', px_sd FROM f UNION ALL
    SELECT activity, position, 'y_sd', py_sd FROM f UNION ALL
    SELECT activity, position, 'z_sd', pz_sd FROM f
)
SELECT activity, count(*) AS n_rows, count(px_sd) AS x_sd, count(py_sd) AS y_sd, count(pz_sd) AS z_sd,
       count(subject) AS subject
FROM f WHERE activity IS NOT NULL GROUP BY activity
