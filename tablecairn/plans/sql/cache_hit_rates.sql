-- Daily cache routing counts per source.
WITH q AS (
  SELECT DISTINCT ON (request_id) *, md5(regexp_replace(lower(replace(question, 'İ', 'i̇')), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS question_key FROM question_requests WHERE question IS NOT NULL AND regexp_matches(question, '[^\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]')),
t AS (SELECT DISTINCT ON (session_id, seq) * FROM chat_turns),
hist AS (
  SELECT q.request_id FROM q
  WHERE q.session_id IS NOT NULL AND q.session_id <> '' AND EXISTS (
    SELECT 1 FROM t WHERE t.session_id = q.session_id AND t.role IN ('user', 'assistant') AND t.event_at < q.received_at
      AND NOT EXISTS (SELECT 1 FROM t r WHERE r.session_id = q.session_id AND r.role = 'reset'
                      AND r.event_at < q.received_at AND r.event_at >= t.event_at))),
latest AS (SELECT source_id, question_key, arg_max(sql, version) AS latest_sql FROM sql_cache_entries GROUP BY 1, 2),
usable AS (SELECT DISTINCT c.source_id, c.question_key FROM sql_cache_entries c
           JOIN catalog_sources s ON s.source_id = c.source_id AND s.schema_hash IS NOT NULL AND c.schema_hash = s.schema_hash),
routes AS (
  SELECT q.request_id, q.source_id, q.question, q.received_at, q.question_key,
         CASE WHEN coalesce(q.use_cache, true) = false OR q.request_id IN (SELECT request_id FROM hist) THEN 'bypass'
              WHEN u.question_key IS NOT NULL THEN 'hit' ELSE 'miss' END AS route,
         l.latest_sql
  FROM q LEFT JOIN usable u ON u.source_id = q.source_id AND u.question_key = q.question_key
         LEFT JOIN latest l ON l.source_id = q.source_id AND l.question_key = q.question_key)
SELECT source_id, CAST(received_at AS DATE) AS day, count(*) FILTER (WHERE route = 'hit') AS hits,
       count(*) FILTER (WHERE route = 'miss') AS misses, count(*) FILTER (WHERE route = 'bypass') AS bypasses,
       CASE WHEN count(*) FILTER (WHERE route IN ('hit', 'miss')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE route = 'hit') / count(*) FILTER (WHERE route IN ('hit', 'miss')) END AS hit_rate
FROM routes GROUP BY 1, 2
