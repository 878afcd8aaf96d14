-- Every (source, table) in the column dumps with the source's dialect.
SELECT t.source_id, CASE WHEN s.url IS NULL OR trim(s.url) = '' THEN NULL WHEN split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) = 'postgres' THEN 'postgresql' WHEN split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) = 'mariadb' THEN 'mysql' ELSE split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) END AS dialect, t.table_name
FROM (SELECT DISTINCT source_id, table_name FROM raw_catalog_columns) t
LEFT JOIN catalog_sources s ON s.source_id = t.source_id
