WITH k AS (SELECT regexp_extract(object_key, '^(raw|processed)/([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 1) AS area,
                  TRY_CAST(regexp_extract(object_key, '^(raw|processed)/([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 2) AS DATE) AS run_date,
                  regexp_extract(object_key, '^(raw|processed)/([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 3) AS name,
                  object_key, size_bytes, last_modified
           FROM lake_objects WHERE regexp_matches(object_key, '^(raw|processed)/([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$'))
SELECT area, run_date, COUNT(*) AS n_objects, SUM(size_bytes)::BIGINT AS total_bytes,
       COUNT(DISTINCT CASE WHEN area = 'processed' THEN name
                           WHEN regexp_matches(object_key, '^raw/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+\.(csv|parquet)$')
                           THEN regexp_extract(object_key, '^raw/[0-9]{4}-[0-9]{2}-[0-9]{2}/([^/]+)\.(csv|parquet)$', 1) END) AS n_tables,
       MAX(last_modified) AS last_modified
FROM k WHERE run_date IS NOT NULL GROUP BY area, run_date
