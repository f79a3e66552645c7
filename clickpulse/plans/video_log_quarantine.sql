-- Topic records that cannot be decoded into a view, with the first failing check.
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM video_topic),
p AS (SELECT *, string_split(record_value, chr(9)) AS f FROM d),
e AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS et FROM p)
SELECT topic, kafka_partition, kafka_offset, record_value,
       CASE WHEN len(f) < 9 THEN 'fewer than nine fields'
            WHEN et IS NULL THEN 'event time not yyyy-MM-dd HH:mm:ss'
            WHEN f[3] = '' THEN 'empty user id'
            ELSE 'empty video id' END AS reason
FROM e WHERE len(f) < 9 OR et IS NULL OR f[3] = '' OR f[9] = ''
