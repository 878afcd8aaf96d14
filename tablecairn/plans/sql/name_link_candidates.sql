-- Undeclared links proposed by column names and single-column keys, per source.
WITH c AS (
  SELECT DISTINCT source_id, table_name, column_name,
    CASE WHEN lower(column_name) = 'id' THEN
           CASE WHEN lower(table_name) LIKE '%ies' THEN regexp_replace(lower(table_name), 'ies$', 'y')
                WHEN regexp_matches(lower(table_name), '(s|x|ch)es$') THEN regexp_replace(lower(table_name), 'es$', '')
                WHEN lower(table_name) LIKE '%s' THEN regexp_replace(lower(table_name), 's$', '')
                ELSE lower(table_name) END
         ELSE nullif(regexp_extract(lower(column_name), '^(?:[a-z]{1,2}_)?(.+?)(?:_id|_?key)$', 1), '') END AS stem
  FROM raw_catalog_columns),
k AS (SELECT DISTINCT source_id, table_name, from_columns[1] AS column_name FROM raw_catalog_constraints
      WHERE upper(trim(kind)) IN ('PRIMARY KEY', 'UNIQUE') AND len(from_columns) = 1),
p AS (SELECT c.* FROM c JOIN k USING (source_id, table_name, column_name)
      WHERE c.stem IS NOT NULL AND length(c.stem) >= 3 AND starts_with(lower(c.table_name), c.stem)),
fk AS (SELECT DISTINCT source_id, table_name AS from_table, unnest(from_columns) AS from_column, to_table
       FROM raw_catalog_constraints WHERE upper(trim(kind)) = 'FOREIGN KEY')
SELECT ch.source_id, ch.table_name AS from_table, ch.column_name AS from_column, p.table_name AS to_table,
       p.column_name AS to_column,
       CASE WHEN lower(p.table_name) = p.stem OR lower(p.table_name) = p.stem || 's' THEN 'exact' ELSE 'prefix' END AS name_match
FROM c ch JOIN p ON ch.source_id = p.source_id AND ch.stem = p.stem AND ch.table_name <> p.table_name
WHERE NOT EXISTS (SELECT 1 FROM fk WHERE fk.source_id = ch.source_id AND fk.from_table = ch.table_name
                  AND fk.from_column = ch.column_name AND fk.to_table = p.table_name)
