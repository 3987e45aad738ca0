-- One row per distinct offset with its whole-second document stamp.
SELECT DISTINCT "offset", arrival_ts, value, date_trunc('second', arrival_ts) AS doc_second FROM text_feed
