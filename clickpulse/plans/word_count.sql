-- Occurrences of each comma-separated word of the feed.
WITH d AS (SELECT DISTINCT line_id, line FROM word_lines),
w AS (SELECT unnest(CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS word FROM d)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY word
