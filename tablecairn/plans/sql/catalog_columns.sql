-- One row per column; unknown nullability is true, an empty default is null.
SELECT DISTINCT source_id, table_name, ordinal, column_name, data_type,
       coalesce(nullable, true) AS nullable,
       CASE WHEN default_value = '' THEN NULL ELSE default_value END AS default_value
FROM raw_catalog_columns
