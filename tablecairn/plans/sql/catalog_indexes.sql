-- Indexes with ordered column lists; unknown uniqueness counts as false.
SELECT source_id, table_name, index_name,
       list(column_name ORDER BY pos) AS columns,
       bool_or(coalesce(is_unique, false)) AS is_unique
FROM (SELECT DISTINCT * FROM raw_catalog_indexes)
GROUP BY source_id, table_name, index_name
