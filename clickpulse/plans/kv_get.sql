-- Plain value of every key named by set changes.
SELECT k.state_key, s.value
FROM (SELECT DISTINCT state_key FROM kv_changes WHERE op = 'set') k
LEFT JOIN kv_state s ON s.state_key = k.state_key AND s.field IS NULL
