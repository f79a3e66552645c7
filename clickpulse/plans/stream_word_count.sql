-- Words counted within each 3-second arrival batch.
WITH d AS (SELECT DISTINCT line_id, received_at, line FROM word_lines),
w AS (SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3000000) AS batch_start,
             unnest(CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS word FROM d)
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY 1, 2
