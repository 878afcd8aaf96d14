WITH listed AS (
  SELECT source_id, captured_at, table_name, column_name, arg_min(data_type, ordinal) AS data_type
  FROM raw_catalog_captures GROUP BY ALL),
times AS (
  SELECT source_id, captured_at, lag(captured_at) OVER (PARTITION BY source_id ORDER BY captured_at) AS previous_captured_at
  FROM (SELECT DISTINCT source_id, captured_at FROM raw_catalog_captures)),
newer AS (SELECT l.*, t.previous_captured_at FROM listed l JOIN times t USING (source_id, captured_at)
          WHERE t.previous_captured_at IS NOT NULL),
older AS (SELECT l.source_id, t.captured_at, l.table_name, l.column_name, l.data_type, t.previous_captured_at
          FROM listed l JOIN times t ON l.source_id = t.source_id AND l.captured_at = t.previous_captured_at)
SELECT source_id, previous_captured_at, captured_at, table_name, column_name,
       CASE WHEN o.data_type IS NULL THEN 'added' WHEN n.data_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       o.data_type AS old_type, n.data_type AS new_type
FROM newer n FULL JOIN older o USING (source_id, previous_captured_at, captured_at, table_name, column_name)
WHERE o.data_type IS NULL OR n.data_type IS NULL
   OR lower(regexp_replace(o.data_type, '\s+', '', 'g')) <> lower(regexp_replace(n.data_type, '\s+', '', 'g'))
