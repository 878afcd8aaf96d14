-- Base types per dialect.
WITH c AS (SELECT DISTINCT ON (source_id, table_name, ordinal) source_id, table_name, ordinal, data_type FROM raw_catalog_columns)
SELECT CASE WHEN s.url IS NULL OR trim(s.url) = '' THEN NULL WHEN split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) = 'postgres' THEN 'postgresql' WHEN split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) = 'mariadb' THEN 'mysql' ELSE split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) END AS dialect, upper(trim(split_part(c.data_type, '(', 1))) AS base_type,
       count(*) AS n_columns, count(DISTINCT c.source_id) AS n_sources
FROM c LEFT JOIN catalog_sources s ON s.source_id = c.source_id
GROUP BY 1, 2
