-- Per table: first 15 columns as name(basetype), key columns, foreign-key targets.
WITH c AS (SELECT DISTINCT ON (source_id, table_name, ordinal) * FROM raw_catalog_columns),
cols AS (SELECT source_id, table_name,
                list(column_name || '(' || split_part(data_type, '(', 1) || ')' ORDER BY ordinal) FILTER (WHERE rn <= 15) AS columns
         FROM (SELECT *, row_number() OVER (PARTITION BY source_id, table_name ORDER BY ordinal) AS rn FROM c)
         GROUP BY source_id, table_name),
k AS (SELECT DISTINCT * FROM raw_catalog_constraints),
pk AS (SELECT source_id, table_name, list(from_columns[pos] ORDER BY pos) AS pk
       FROM k, range(1, len(k.from_columns) + 1) r(pos)
       WHERE upper(trim(kind)) = 'PRIMARY KEY' AND from_columns[pos] IS NOT NULL GROUP BY source_id, table_name),
fk AS (SELECT source_id, table_name,
              list(concat_ws('->', from_columns[pos], to_table) ORDER BY constraint_name NULLS LAST, pos) AS fk
       FROM k, range(1, len(k.from_columns) + 1) r(pos)
       WHERE upper(trim(kind)) = 'FOREIGN KEY' GROUP BY source_id, table_name)
SELECT cols.source_id, cols.table_name, cols.columns,
       coalesce(pk.pk, CAST([] AS VARCHAR[])) AS pk, coalesce(fk.fk, CAST([] AS VARCHAR[])) AS fk
FROM cols LEFT JOIN pk USING (source_id, table_name) LEFT JOIN fk USING (source_id, table_name)
