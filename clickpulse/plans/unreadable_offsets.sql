-- Saved offsets of the tracking group that are not a non-negative decimal integer.
SELECT DISTINCT topic_partition, offset_value FROM consumer_offsets
WHERE group_id = 'pvuv-stream' AND NOT regexp_full_match(offset_value, '[0-9]+')
