-- Every line of every text, ended by one line feed whatever ended it.
WITH texts AS (
    SELECT regexp_replace(text, '\r\n?', chr(10), 'g') AS body, right(text, 1) = chr(13) AS ends_in_return
    FROM documents WHERE text IS NOT NULL
)
-- The line feed after a text completes a carriage return at its end.
SELECT unnest(string_split(CASE WHEN ends_in_return THEN left(body, length(body) - 1) ELSE body END, chr(10))) || chr(10) AS value
FROM texts
