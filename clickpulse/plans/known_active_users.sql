-- Users who watched videos and are known.
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM video_topic),
u AS (SELECT topic, kafka_partition, kafka_offset, record_ts, string_split(record_value, chr(9))[3] AS user_id FROM d),
r AS (SELECT * FROM u WHERE user_id IS NOT NULL AND user_id <> '')
SELECT DISTINCT user_id FROM r WHERE user_id IN (SELECT user_id FROM known_users)
