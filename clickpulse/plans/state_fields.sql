-- Sorted field names of every key the change log mentions.
WITH k AS (SELECT DISTINCT state_key FROM kv_changes),
f AS (SELECT state_key, list_sort(list(DISTINCT field)) AS fields FROM kv_state WHERE field IS NOT NULL GROUP BY state_key)
SELECT k.state_key, COALESCE(f.fields, []::VARCHAR[]) AS fields FROM k LEFT JOIN f USING (state_key)
