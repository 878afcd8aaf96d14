-- Connected components of each source's foreign-key graph (recursive closure).
WITH RECURSIVE nodes AS (SELECT DISTINCT source_id, table_name FROM raw_catalog_columns),
e0 AS (SELECT DISTINCT k.source_id, k.table_name AS a, k.to_table AS b FROM raw_catalog_constraints k
       WHERE upper(trim(kind)) = 'FOREIGN KEY' AND k.table_name <> k.to_table
         AND EXISTS (SELECT 1 FROM nodes n WHERE n.source_id = k.source_id AND n.table_name = k.table_name)
         AND EXISTS (SELECT 1 FROM nodes n WHERE n.source_id = k.source_id AND n.table_name = k.to_table)),
e AS (SELECT source_id, a, b FROM e0 UNION SELECT source_id, b, a FROM e0),
reach(source_id, src, dst) AS (
  SELECT source_id, table_name, table_name FROM nodes
  UNION
  SELECT r.source_id, r.src, e.b FROM reach r JOIN e ON e.source_id = r.source_id AND e.a = r.dst),
comp AS (SELECT source_id, src AS table_name, min(dst) AS component FROM reach GROUP BY 1, 2)
SELECT source_id, table_name, component, count(*) OVER (PARTITION BY source_id, component) AS component_size FROM comp
