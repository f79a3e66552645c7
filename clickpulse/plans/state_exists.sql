-- Whether each key the change log mentions exists.
SELECT k.state_key, k.state_key IN (SELECT state_key FROM kv_state) AS found
FROM (SELECT DISTINCT state_key FROM kv_changes) k
