-- The snapshot after applying every change in seq order.
WITH c0 AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM kv_changes)
      WHERE (op = 'hset' AND field IS NOT NULL AND value IS NOT NULL) OR (op = 'set' AND value IS NOT NULL) OR (op = 'hdel' AND field IS NOT NULL) OR (op = 'hincrbyfloat' AND field IS NOT NULL AND delta IS NOT NULL)),
c AS (SELECT seq, op, state_key, CASE WHEN op = 'set' THEN NULL ELSE field END AS field, value, delta FROM c0),
last_reset AS (SELECT state_key, field, max(seq) AS rseq FROM c WHERE op IN ('hset', 'set', 'hdel') GROUP BY 1, 2),
r AS (SELECT l.state_key, l.field, l.rseq, c.op AS rop, c.value AS rval FROM last_reset l JOIN c ON c.seq = l.rseq),
i AS (SELECT c.state_key, c.field, sum(CAST(c.delta AS DECIMAL(38,12))) AS s
      FROM c LEFT JOIN r ON c.state_key = r.state_key AND c.field = r.field
      WHERE c.op = 'hincrbyfloat' AND c.field IS NOT NULL AND (r.rseq IS NULL OR c.seq > r.rseq)
      GROUP BY 1, 2),
k AS (SELECT state_key, field FROM kv_state UNION SELECT state_key, field FROM r UNION SELECT state_key, field FROM i),
j AS (SELECT k.state_key, k.field,
             CASE WHEN r.rseq IS NOT NULL THEN r.rop <> 'hdel' ELSE s0.value IS NOT NULL END AS present,
             CASE WHEN r.rseq IS NOT NULL THEN r.rval ELSE s0.value END AS base,
             i.s
      FROM k
      LEFT JOIN kv_state s0 ON s0.state_key = k.state_key AND s0.field IS NOT DISTINCT FROM k.field
      LEFT JOIN r ON r.state_key = k.state_key AND r.field IS NOT DISTINCT FROM k.field
      LEFT JOIN i ON i.state_key = k.state_key AND i.field IS NOT DISTINCT FROM k.field)
SELECT state_key, field,
       CASE WHEN s IS NULL THEN base
            WHEN NOT present THEN CASE WHEN regexp_replace(regexp_replace(CAST(s AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') = '-0' THEN '0' ELSE regexp_replace(regexp_replace(CAST(s AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') END
            WHEN regexp_matches(base, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CASE WHEN regexp_replace(regexp_replace(CAST((CAST(base AS DECIMAL(38,12)) + s) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') = '-0' THEN '0' ELSE regexp_replace(regexp_replace(CAST((CAST(base AS DECIMAL(38,12)) + s) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') END
            ELSE base END AS value
FROM j WHERE (s IS NULL AND present) OR s IS NOT NULL
