-- One edge per column position of each foreign key; missing referred columns become 'id'.
SELECT source_id, constraint_name, CAST(pos AS INTEGER) AS key_seq, table_name AS from_table,
       from_columns[pos] AS from_column, to_table,
       coalesce(CASE WHEN to_columns IS NULL OR len(to_columns) < pos THEN NULL ELSE to_columns[pos] END, 'id') AS to_column,
       'foreign_key' AS type
FROM (SELECT DISTINCT * FROM raw_catalog_constraints WHERE upper(trim(kind)) = 'FOREIGN KEY') c,
     range(1, len(c.from_columns) + 1) r(pos)
