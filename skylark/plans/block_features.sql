-- Disjoint 15-reading blocks per recording (short tail dropped) with per-axis mean and sample SD.
WITH l AS (
    SELECT *, regexp_extract(file_path, 'RawData/([^/]+)/([^/]+)/([^/]+)_([0-9]+)\.csv$', ['subject', 'folder', 'name', 'epoch']) AS pth,
           string_split(line, ',') AS parts
    FROM recording_lines
),
t AS (
    SELECT file_path, line_no, pth.subject AS subject,
           CASE lower(pth.name) WHEN 'running' THEN 'run' WHEN 'walking' THEN 'walk' WHEN 'standing' THEN 'stand' END AS activity,
           lower(string_split_regex(pth.folder, '[_-]')[2]) AS orientation,
           lower(string_split_regex(pth.folder, '[_-]')[3]) AS position,
           make_timestamptz(TRY_CAST(pth.epoch AS BIGINT) * 1000) AS start,
           len(parts) AS n_fields,
           CASE WHEN regexp_matches(trim(parts[1]), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN timezone('UTC', try_strptime(trim(parts[1]), '%Y-%m-%d %H:%M:%S') - INTERVAL 7 HOUR) END AS ts,
           CASE WHEN regexp_matches(trim(parts[2]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(parts[2]) AS DOUBLE) END AS x,
           CASE WHEN regexp_matches(trim(parts[3]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(parts[3]) AS DOUBLE) END AS y,
           CASE WHEN regexp_matches(trim(parts[4]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(parts[4]) AS DOUBLE) END AS z
    FROM l
),
rd AS (
    SELECT file_path, line_no, subject, activity, orientation, position, start, ts, x, y, z FROM t
    WHERE n_fields >= 4 AND ts IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(z)
),
k AS (SELECT *, (row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1) // 15 AS block FROM rd),
b AS (
    SELECT file_path, block, count(*) AS n, avg(x) AS x_mean, avg(y) AS y_mean, avg(z) AS z_mean,
           stddev_samp(x) AS x_sd, stddev_samp(y) AS y_sd, stddev_samp(z) AS z_sd,
           first(activity) AS activity, first(position) AS position, first(subject) AS subject,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM k GROUP BY file_path, block
)
SELECT file_path, block, x_mean, y_mean, z_mean, x_sd, y_sd, z_sd,
       CASE activity WHEN 'run' THEN 1 WHEN 'walk' THEN 2 WHEN 'stand' THEN 3 END AS label,
       activity, position, subject, first_ts, last_ts
FROM b WHERE n = 15
