-- Integer mean seconds per channel (seconds are never negative).
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM video_topic),
p AS (SELECT *, string_split(record_value, chr(9)) AS f FROM d),
e AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS et FROM p WHERE len(f) >= 9),
v AS (SELECT topic, kafka_partition, kafka_offset, record_ts, et AS event_time, strftime(et, '%Y%m%d') AS date_id,
             f[3] AS user_id, f[9] AS video_id, f[5] AS network, f[8] AS channel,
             CASE WHEN regexp_full_match(f[7], '[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS seconds, f[6] AS province
      FROM e WHERE et IS NOT NULL AND f[3] <> '' AND f[9] <> '')
SELECT channel, CAST(sum(seconds) // count(*) AS BIGINT) AS avg_seconds FROM v WHERE seconds IS NOT NULL GROUP BY channel
