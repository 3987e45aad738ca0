-- Feature rows with |z| < 3 on every SD feature (missing values drop their row).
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
),
s AS (SELECT avg(px_sd) AS mx, stddev_pop(px_sd) AS sx, avg(py_sd) AS my, stddev_pop(py_sd) AS sy,
             avg(pz_sd) AS mz, stddev_pop(pz_sd) AS sz FROM f),
z AS (
    SELECT f.*, CASE WHEN sx = 0 THEN 0.0 ELSE (px_sd - mx) / sx END AS zx,
           CASE WHEN sy = 0 THEN 0.0 ELSE (py_sd - my) / sy END AS zy,
           CASE WHEN sz = 0 THEN 0.0 ELSE (pz_sd - mz) / sz END AS zz
    FROM f, s WHERE px_sd IS NOT NULL AND py_sd IS NOT NULL AND pz_sd IS NOT NULL
)
SELECT window_id, x_mean, y_mean, z_mean, x_sd, y_sd, z_sd, label, activity, position, subject
FROM z WHERE abs(zx) < 3 AND abs(zy) < 3 AND abs(zz) < 3
