-- Statements and requests per reported forbidden word.
WITH stmts AS (
  SELECT request_id, attempt, regexp_replace(replace(regexp_replace(reply, '(?i)```sql', '', 'g'), '```', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS sql FROM model_replies
  WHERE purpose IN ('generate', 'repair') AND reply IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY replied_at DESC, reply DESC) = 1),
screened AS (SELECT request_id, attempt, sql, CASE WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])DROP([^\pL\pN_]|$)') THEN 'DROP' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])DELETE([^\pL\pN_]|$)') THEN 'DELETE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])UPDATE([^\pL\pN_]|$)') THEN 'UPDATE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])ALTER([^\pL\pN_]|$)') THEN 'ALTER' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])TRUNCATE([^\pL\pN_]|$)') THEN 'TRUNCATE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])INSERT([^\pL\pN_]|$)') THEN 'INSERT' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])CREATE([^\pL\pN_]|$)') THEN 'CREATE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])REPLACE([^\pL\pN_]|$)') THEN 'REPLACE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])EXEC([^\pL\pN_]|$)') THEN 'EXEC' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])EXECUTE([^\pL\pN_]|$)') THEN 'EXECUTE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])GRANT([^\pL\pN_]|$)') THEN 'GRANT' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])REVOKE([^\pL\pN_]|$)') THEN 'REVOKE' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])COPY([^\pL\pN_]|$)') THEN 'COPY' WHEN regexp_matches(regexp_replace(upper(sql), '''[^'']*''', '', 'g'), '(^|[^\pL\pN_])VACUUM([^\pL\pN_]|$)') THEN 'VACUUM' END AS blocked_word FROM stmts)
SELECT blocked_word, count(*) AS n_statements, count(DISTINCT request_id) AS n_requests FROM screened WHERE blocked_word IS NOT NULL GROUP BY 1
