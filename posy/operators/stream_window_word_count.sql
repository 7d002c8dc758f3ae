-- Word counts per UTC hour of message time.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stream_messages WHERE topic = 'shop.chat'),
w AS (SELECT ts, unnest(string_split(value, ' ')) AS word FROM m WHERE value IS NOT NULL)
SELECT date_trunc('hour', ts) AS window_start, word, count(*) AS count FROM w GROUP BY 1, 2
