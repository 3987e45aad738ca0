-- Top three distinct games of each UTC day of time_stamp.
SELECT day, rank::INTEGER AS rank, time_stamp, name, score FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, time_stamp, name, date NULLS LAST) AS rank
    FROM (SELECT *, CAST(to_timestamp(time_stamp) AT TIME ZONE 'UTC' AS DATE) AS day FROM (SELECT DISTINCT * FROM score_history))
) WHERE rank <= 3
