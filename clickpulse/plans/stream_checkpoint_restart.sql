-- Records per user over the whole stream, read in two runs.
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM video_topic),
u AS (SELECT topic, kafka_partition, kafka_offset, record_ts, string_split(record_value, chr(9))[3] AS user_id FROM d),
r AS (SELECT * FROM u WHERE user_id IS NOT NULL AND user_id <> '')
SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM r GROUP BY user_id
