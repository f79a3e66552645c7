-- Start, end and records left for every consumer group, a new one included, and topic partition.
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM video_topic),
e AS (SELECT topic, kafka_partition, min(kafka_offset) AS earliest, max(kafka_offset) + 1 AS end_offset FROM r GROUP BY ALL),
g AS (SELECT group_id FROM consumer_offsets UNION SELECT 'first-run'),
s AS (SELECT DISTINCT group_id, topic_partition, coalesce(TRY_CAST(offset_value AS BIGINT), 9223372036854775807) AS saved
      FROM consumer_offsets WHERE regexp_full_match(offset_value, '[0-9]+')),
w AS (SELECT g.group_id, e.*, least(end_offset, greatest(earliest, coalesce(saved, earliest))) AS start_offset
      FROM g CROSS JOIN e LEFT JOIN s ON s.group_id = g.group_id AND s.topic_partition = e.topic || '^' || e.kafka_partition)
SELECT group_id, topic, kafka_partition, start_offset, end_offset,
       CAST((SELECT count(*) FROM r WHERE r.topic = w.topic AND r.kafka_partition = w.kafka_partition AND r.kafka_offset >= w.start_offset) AS BIGINT) AS remaining
FROM w
