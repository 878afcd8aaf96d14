-- Final outcome of every answerable request.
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
         LEFT JOIN latest l ON l.source_id = q.source_id AND l.question_key = q.question_key),
stmts AS (
  SELECT request_id, attempt, regexp_replace(replace(regexp_replace(reply, '(?i)```sql', '', 'g'), '```', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS sql FROM model_replies
  WHERE purpose IN ('generate', 'repair') AND reply IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY replied_at DESC, reply DESC) = 1),
screened AS (SELECT request_id, attempt, sql, CASE WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])DROP([^\pL\pN_]|$)') THEN 'DROP' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])DELETE([^\pL\pN_]|$)') THEN 'DELETE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])UPDATE([^\pL\pN_]|$)') THEN 'UPDATE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])ALTER([^\pL\pN_]|$)') THEN 'ALTER' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])TRUNCATE([^\pL\pN_]|$)') THEN 'TRUNCATE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])INSERT([^\pL\pN_]|$)') THEN 'INSERT' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])CREATE([^\pL\pN_]|$)') THEN 'CREATE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])REPLACE([^\pL\pN_]|$)') THEN 'REPLACE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])EXEC([^\pL\pN_]|$)') THEN 'EXEC' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])EXECUTE([^\pL\pN_]|$)') THEN 'EXECUTE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])GRANT([^\pL\pN_]|$)') THEN 'GRANT' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])REVOKE([^\pL\pN_]|$)') THEN 'REVOKE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])COPY([^\pL\pN_]|$)') THEN 'COPY' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])VACUUM([^\pL\pN_]|$)') THEN 'VACUUM' END AS blocked_word FROM stmts),
fails AS (SELECT request_id, attempt, arg_max(error, replied_at) AS model_error FROM model_replies
          WHERE purpose IN ('generate', 'repair') GROUP BY 1, 2 HAVING count(reply) = 0),
ex AS (SELECT DISTINCT ON (request_id, attempt) request_id, attempt, error AS exec_error, true AS ran FROM execution_log),
att AS (
  SELECT r.request_id, a.attempt, s.sql,
         CASE WHEN s.sql IS NULL THEN 'model_failed' WHEN s.blocked_word IS NOT NULL THEN 'blocked'
              WHEN e.ran IS NOT NULL AND e.exec_error IS NULL THEN 'ok' ELSE 'error' END AS outcome,
         CASE WHEN s.sql IS NULL THEN coalesce(f.model_error, 'no reply')
              WHEN s.blocked_word IS NOT NULL THEN 'forbidden word ' || s.blocked_word
              WHEN e.ran IS NULL THEN 'not run' ELSE e.exec_error END AS error
  FROM routes r CROSS JOIN (VALUES (1), (2), (3)) a(attempt)
  LEFT JOIN screened s ON s.request_id = r.request_id AND s.attempt = a.attempt
  LEFT JOIN fails f ON f.request_id = r.request_id AND f.attempt = a.attempt
  LEFT JOIN ex e ON e.request_id = r.request_id AND e.attempt = a.attempt
  WHERE r.route IN ('miss', 'bypass')),
trace AS (
  SELECT * FROM att a WHERE NOT EXISTS (
    SELECT 1 FROM att b WHERE b.request_id = a.request_id AND b.attempt < a.attempt AND b.outcome <> 'error')),
ex1 AS (SELECT * FROM ex WHERE attempt = 1),
last AS (SELECT request_id, max(attempt) AS attempts, arg_max(outcome, attempt) AS outcome, arg_max(error, attempt) AS error,
                arg_max(sql, attempt) FILTER (WHERE sql IS NOT NULL) AS sql FROM trace GROUP BY 1),
outcomes AS (
  SELECT r.request_id, r.route,
         CASE WHEN e.ran IS NULL OR e.exec_error IS NOT NULL THEN 'failed' ELSE 'ok' END AS status,
         1 AS attempts, r.latest_sql AS sql,
         CASE WHEN e.ran IS NULL THEN 'not run' ELSE e.exec_error END AS error
  FROM routes r LEFT JOIN ex1 e ON e.request_id = r.request_id WHERE r.route = 'hit'
  UNION ALL
  SELECT r.request_id, r.route,
         CASE WHEN l.outcome = 'ok' THEN 'ok' WHEN l.outcome = 'blocked' THEN 'blocked' ELSE 'failed' END,
         CAST(l.attempts AS INTEGER), l.sql, CASE WHEN l.outcome = 'ok' THEN NULL ELSE l.error END
  FROM routes r JOIN last l ON l.request_id = r.request_id WHERE r.route IN ('miss', 'bypass'))
SELECT request_id, route, status, attempts, sql, error FROM outcomes
