-- Ten equal-width bins per (activity, SD feature) over the cohort's own range, empty bins included.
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
v AS (SELECT activity, feature, value FROM long WHERE activity IS NOT NULL AND value IS NOT NULL AND feature LIKE '%_sd'),
r AS (SELECT activity, feature, min(value) AS lo, max(value) AS hi FROM v GROUP BY activity, feature),
b AS (
    SELECT v.activity, v.feature,
           CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((v.value - r.lo) / ((r.hi - r.lo) / 10.0))::INTEGER + 1, 10) END AS bin
    FROM v JOIN r USING (activity, feature)
),
c AS (SELECT activity, feature, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT r.*, s.bin::INTEGER AS bin FROM r, range(1, 11) s(bin))
SELECT g.activity, g.feature, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 10.0) AS bin_lo,
       g.lo + g.bin * ((g.hi - g.lo) / 10.0) AS bin_hi, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (activity, feature, bin)
