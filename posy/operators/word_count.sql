-- Words split at single spaces, empty words included, over distinct chat messages.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stream_messages WHERE topic = 'shop.chat'),
w AS (SELECT ts, unnest(string_split(value, ' ')) AS word FROM m WHERE value IS NOT NULL)
SELECT word, count(*) AS count FROM w GROUP BY word
