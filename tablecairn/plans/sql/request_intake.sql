-- Accepted requests with defaults applied.
SELECT DISTINCT ON (q.request_id) q.request_id, q.source_id, nullif(q.session_id, '') AS session_id, q.seq, q.question,
       coalesce(q.explain, false) AS explain, coalesce(q.use_cache, true) AS use_cache, q.received_at
FROM question_requests q JOIN catalog_sources s ON s.source_id = q.source_id AND s.url IS NOT NULL AND trim(s.url) <> ''
WHERE q.question IS NOT NULL AND regexp_matches(q.question, '[^\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]')
