-- One record per feed line, the line being key and value.
SELECT 'words' AS topic, line AS key, line AS value FROM (SELECT DISTINCT line_id, line FROM word_lines)
