-- Distinct existing and new users of the stream.
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM video_topic),
u AS (SELECT topic, kafka_partition, kafka_offset, record_ts, string_split(record_value, chr(9))[3] AS user_id FROM d),
r AS (SELECT * FROM u WHERE user_id IS NOT NULL AND user_id <> ''),
c AS (SELECT DISTINCT user_id, CASE WHEN user_id IN (SELECT user_id FROM known_users) THEN 'existing' ELSE 'new' END AS cohort FROM r)
SELECT k.cohort, CAST(count(c.user_id) AS BIGINT) AS uv
FROM (VALUES ('existing'), ('new')) AS k(cohort) LEFT JOIN c USING (cohort) GROUP BY k.cohort
