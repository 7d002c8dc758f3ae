-- Each message identity once.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", msg_key, value, ts FROM stream_messages
