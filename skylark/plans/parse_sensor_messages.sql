-- Good readings, one per distinct (device, payload), from the smallest offset.
WITH m AS (
    SELECT *, CASE WHEN value LIKE 'b''%''' AND length(value) >= 3 THEN substr(value, 3, length(value) - 3)
                   ELSE value END AS payload
    FROM sensor_feed
),
f AS (SELECT *, string_split(payload, ',') AS parts FROM m),
t AS (
    SELECT *, len(parts) AS n_fields,
           CASE WHEN regexp_matches(trim(parts[1]), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN timezone('UTC', try_strptime(trim(parts[1]), '%Y-%m-%d %H:%M:%S') - INTERVAL 7 HOUR) END AS ts,
           CASE WHEN regexp_matches(trim(parts[2]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(parts[2]) AS DOUBLE) END AS x0,
           CASE WHEN regexp_matches(trim(parts[3]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(parts[3]) AS DOUBLE) END AS y0,
           CASE WHEN regexp_matches(trim(parts[4]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(parts[4]) AS DOUBLE) END AS z0
    FROM f
),
p AS (
    SELECT *, CASE WHEN isfinite(x0) THEN x0 END AS x, CASE WHEN isfinite(y0) THEN y0 END AS y,
           CASE WHEN isfinite(z0) THEN z0 END AS z
    FROM t
),
r AS (
    SELECT *, CASE WHEN value IS NULL THEN 'null value' WHEN n_fields < 4 THEN 'too few fields'
                   WHEN ts IS NULL THEN 'bad time' WHEN x IS NULL OR y IS NULL OR z IS NULL THEN 'bad number' END AS reason
    FROM p
),
good AS (
    SELECT "offset", device_id, ts, x, y, z, arrival_ts FROM r WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, value ORDER BY "offset") = 1
)
SELECT * FROM good
