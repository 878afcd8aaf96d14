-- Failed executions per source and error class (names, literals and numbers masked), most frequent first.
WITH runs AS (
  SELECT request_id, source_id, attempt, error, executed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, attempt ORDER BY executed_at) AS k FROM execution_log) WHERE k = 1),
ok AS (SELECT request_id, min(attempt) AS ok_attempt FROM runs WHERE error IS NULL GROUP BY 1),
failed AS (
  SELECT f.*, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(f.error,
           '"[^"]*"', '"?"', 'g'), '''[^'']*''', '''?''', 'g'), '[0-9]+', 'N', 'g'), '\s+', ' ', 'g')) AS error_class,
         coalesce(ok.ok_attempt > f.attempt, false) AS recovered
  FROM runs f LEFT JOIN ok USING (request_id) WHERE f.error IS NOT NULL),
classes AS (
  SELECT source_id, error_class, count(*) AS failures, count(DISTINCT request_id) AS requests,
         count(*) FILTER (WHERE recovered) AS recovered, min(executed_at) AS first_seen, max(executed_at) AS last_seen
  FROM failed GROUP BY 1, 2),
texts AS (SELECT source_id, error_class, error, count(*) AS n FROM failed GROUP BY 1, 2, 3),
examples AS (
  SELECT source_id, error_class, error AS example FROM texts
  QUALIFY row_number() OVER (PARTITION BY source_id, error_class ORDER BY n DESC, error) = 1)
SELECT c.source_id,
       CAST(row_number() OVER (PARTITION BY c.source_id ORDER BY c.failures DESC, c.error_class) AS INTEGER) AS rank,
       c.error_class, c.failures, c.requests, c.recovered,
       c.failures / sum(c.failures) OVER (PARTITION BY c.source_id) AS share,
       e.example, c.first_seen, c.last_seen
FROM classes c JOIN examples e USING (source_id, error_class)
