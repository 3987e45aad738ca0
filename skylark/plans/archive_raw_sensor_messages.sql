-- Messages per UTC arrival hour.
SELECT to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS arrival_hour, count(*) AS n_messages
FROM sensor_feed GROUP BY 1
