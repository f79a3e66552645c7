-- The snapshot without the fields named by hdel changes.
SELECT s.state_key, s.field, s.value FROM kv_state s
WHERE NOT EXISTS (SELECT 1 FROM kv_changes c WHERE c.op = 'hdel' AND c.state_key = s.state_key AND c.field = s.field)
