-- Sources, tables and columns per dialect.
WITH c AS (SELECT DISTINCT source_id, table_name, ordinal FROM raw_catalog_columns),
per AS (SELECT source_id, count(DISTINCT table_name) AS n_tables, count(*) AS n_columns FROM c GROUP BY source_id)
SELECT CASE WHEN s.url IS NULL OR trim(s.url) = '' THEN NULL WHEN split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) = 'postgres' THEN 'postgresql' WHEN split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) = 'mariadb' THEN 'mysql' ELSE split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) END AS dialect, count(*) AS n_sources,
       CAST(coalesce(sum(n_tables), 0) AS BIGINT) AS n_tables, CAST(coalesce(sum(n_columns), 0) AS BIGINT) AS n_columns
FROM catalog_sources s LEFT JOIN per ON per.source_id = s.source_id
GROUP BY 1
