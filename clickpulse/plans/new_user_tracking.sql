-- Distinct existing and new users among the records after the saved offsets.
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, record_value FROM video_topic),
s AS (SELECT DISTINCT split_part(topic_partition, '^', 1) AS topic,
             TRY_CAST(split_part(topic_partition, '^', 2) AS INTEGER) AS kafka_partition,
             coalesce(TRY_CAST(offset_value AS BIGINT), 9223372036854775807) AS start_offset
      FROM consumer_offsets WHERE group_id = 'pvuv-stream' AND regexp_full_match(offset_value, '[0-9]+')),
rest AS (SELECT d.* FROM d LEFT JOIN s USING (topic, kafka_partition)
         WHERE s.start_offset IS NULL OR d.kafka_offset >= s.start_offset),
u AS (SELECT string_split(record_value, chr(9))[3] AS user_id FROM rest),
c AS (SELECT DISTINCT user_id, CASE WHEN user_id IN (SELECT user_id FROM known_users) THEN 'existing' ELSE 'new' END AS cohort
      FROM u WHERE user_id IS NOT NULL AND user_id <> '')
SELECT k.cohort, CAST(count(c.user_id) AS BIGINT) AS uv
FROM (VALUES ('existing'), ('new')) AS k(cohort) LEFT JOIN c USING (cohort) GROUP BY k.cohort
