-- Records the consumer group pvuv-stream has still to read.
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, record_value FROM video_topic),
s AS (SELECT DISTINCT split_part(topic_partition, '^', 1) AS topic,
             TRY_CAST(split_part(topic_partition, '^', 2) AS INTEGER) AS kafka_partition,
             coalesce(TRY_CAST(offset_value AS BIGINT), 9223372036854775807) AS start_offset
      FROM consumer_offsets WHERE group_id = 'pvuv-stream' AND regexp_full_match(offset_value, '[0-9]+')),
rest AS (SELECT d.* FROM d LEFT JOIN s USING (topic, kafka_partition)
         WHERE s.start_offset IS NULL OR d.kafka_offset >= s.start_offset)
SELECT topic, kafka_partition, kafka_offset, record_value FROM rest
