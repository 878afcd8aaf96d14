-- Primary-key columns with their 1-based position; null elements skipped.
SELECT source_id, table_name, CAST(pos AS INTEGER) AS key_seq, from_columns[pos] AS column_name
FROM (SELECT DISTINCT * FROM raw_catalog_constraints WHERE upper(trim(kind)) = 'PRIMARY KEY') c,
     range(1, len(c.from_columns) + 1) r(pos)
WHERE from_columns[pos] IS NOT NULL
