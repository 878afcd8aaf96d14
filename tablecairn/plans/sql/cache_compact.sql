-- Latest entry per question under the source's current schema hash.
SELECT c.source_id, c.schema_hash, c.question_key, c.sql, c.version, c.stored_at
FROM (SELECT DISTINCT ON (source_id, question_key, version) * FROM sql_cache_entries) c
JOIN catalog_sources s ON s.source_id = c.source_id AND s.schema_hash IS NOT NULL AND c.schema_hash = s.schema_hash
QUALIFY row_number() OVER (PARTITION BY c.source_id, c.question_key ORDER BY c.version DESC) = 1
