-- Per scope ('all' or position), activity and feature: min, mean, max of range-scaled values.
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
v AS (SELECT activity, position, feature, value FROM long WHERE activity IS NOT NULL AND value IS NOT NULL),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM v GROUP BY feature),
s AS (
    SELECT v.activity, v.feature, unnest(['all', v.position]) AS scope,
           CASE WHEN r.hi = r.lo THEN 0.0 ELSE (v.value - r.lo) / (r.hi - r.lo) END AS x
    FROM v JOIN r USING (feature)
)
SELECT scope, activity, feature, min(x) AS min, avg(x) AS mean, max(x) AS max
FROM s WHERE scope IS NOT NULL GROUP BY scope, activity, feature
