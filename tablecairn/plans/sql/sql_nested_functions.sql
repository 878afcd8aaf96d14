-- Counts and sums of the numeric JSON member k per event type.
WITH e AS (
  SELECT event_type,
         CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                   AND json_type(props, '$.k') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(props, '$.k') AS DOUBLE) END AS k
  FROM events)
SELECT event_type, count(*) AS n_events, count(k) AS n_with_k, CAST(sum(k) AS BIGINT) AS sum_k
FROM e GROUP BY event_type
