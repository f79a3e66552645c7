-- Ad log lines as read back from text files: one trailing carriage return belongs to the line end.
SELECT regexp_replace(line, '\r$', '') AS value FROM ad_log_lines
