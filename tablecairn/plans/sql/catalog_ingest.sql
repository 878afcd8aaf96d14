-- Per-source totals of the normalised catalog.
WITH t AS (SELECT source_id, count(DISTINCT table_name) AS n_tables, count(DISTINCT (table_name, ordinal)) AS n_columns
           FROM raw_catalog_columns GROUP BY source_id),
k AS (SELECT DISTINCT * FROM raw_catalog_constraints),
pk AS (SELECT source_id, sum(len(from_columns)) AS n_pk_columns FROM k WHERE upper(trim(kind)) = 'PRIMARY KEY' GROUP BY source_id),
fk AS (SELECT source_id, sum(len(from_columns)) AS n_fk_edges FROM k WHERE upper(trim(kind)) = 'FOREIGN KEY' GROUP BY source_id),
ix AS (SELECT source_id, count(DISTINCT (table_name, index_name)) AS n_indexes FROM raw_catalog_indexes GROUP BY source_id)
SELECT s.source_id, CASE WHEN s.url IS NULL OR trim(s.url) = '' THEN NULL WHEN split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) = 'postgres' THEN 'postgresql' WHEN split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) = 'mariadb' THEN 'mysql' ELSE split_part(lower(split_part(trim(s.url), ':', 1)), '+', 1) END AS dialect,
       CAST(coalesce(t.n_tables, 0) AS BIGINT) AS n_tables, CAST(coalesce(t.n_columns, 0) AS BIGINT) AS n_columns,
       CAST(coalesce(pk.n_pk_columns, 0) AS BIGINT) AS n_pk_columns, CAST(coalesce(fk.n_fk_edges, 0) AS BIGINT) AS n_fk_edges,
       CAST(coalesce(ix.n_indexes, 0) AS BIGINT) AS n_indexes
FROM catalog_sources s
LEFT JOIN t ON t.source_id = s.source_id LEFT JOIN pk ON pk.source_id = s.source_id
LEFT JOIN fk ON fk.source_id = s.source_id LEFT JOIN ix ON ix.source_id = s.source_id
