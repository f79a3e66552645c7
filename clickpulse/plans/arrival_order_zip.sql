-- The i-th line by id beside the i-th line by arrival.
WITH d AS (SELECT DISTINCT line_id, received_at FROM word_lines),
a AS (SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS pos FROM d),
b AS (SELECT line_id AS arrival_line_id, row_number() OVER (ORDER BY received_at, line_id) - 1 AS pos FROM d)
SELECT CAST(pos AS BIGINT) AS pos, line_id, arrival_line_id FROM a JOIN b USING (pos)
