-- Each name's latest score (by arrival, then offset), first and last seen.
WITH s AS (
    SELECT *, CASE WHEN value LIKE 'b''%''' AND length(value) >= 3 THEN substr(value, 3, length(value) - 3)
                   ELSE value END AS payload
    FROM score_feed WHERE topic = '/scores' OR starts_with(topic, '/scores/')
),
p AS (SELECT *, string_split(payload, ':') AS parts FROM s),
q AS (
    SELECT *, coalesce(len(parts) = 2 AND length(parts[1]) > 0 AND regexp_matches(trim(parts[2]), '^[+-]?[0-9]+$')
                       AND TRY_CAST(trim(parts[2]) AS BIGINT) IS NOT NULL, false) AS ok
    FROM p
),
parsed AS (
    SELECT "offset", arrival_ts, topic, CASE WHEN ok THEN parts[1] END AS name,
           CASE WHEN ok THEN TRY_CAST(trim(parts[2]) AS BIGINT) END AS score, ok
    FROM q
)
SELECT name, first(score ORDER BY arrival_ts DESC, "offset" DESC) AS score, min(arrival_ts) AS first_seen,
       max(arrival_ts) AS last_seen
FROM parsed WHERE ok GROUP BY name
