-- Most asked normalised questions per source.
WITH q AS (SELECT DISTINCT ON (request_id) request_id, source_id, regexp_replace(lower(replace(question, 'İ', 'i̇')), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS question FROM question_requests WHERE question IS NOT NULL AND regexp_matches(question, '[^\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]')),
c AS (SELECT source_id, question, count(DISTINCT request_id) AS n_requests FROM q GROUP BY 1, 2)
SELECT source_id, CAST(rank AS INTEGER) AS rank, question, n_requests FROM (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY n_requests DESC, question) AS rank FROM c) WHERE rank <= 10
