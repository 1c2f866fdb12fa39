WITH l AS (SELECT DISTINCT regexp_extract(object_key, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\.(csv|parquet)$', 2) AS table_name,
       regexp_extract(object_key, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\.(csv|parquet)$', 3) AS format,
       TRY_CAST(regexp_extract(object_key, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS run_date
  FROM lake_objects WHERE regexp_matches(object_key, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\.(csv|parquet)$'))
SELECT table_name, run_date, bool_or(format = 'csv') AS has_csv, bool_or(format = 'parquet') AS has_parquet
FROM l WHERE run_date IS NOT NULL GROUP BY ALL HAVING bool_or(format = 'csv') <> bool_or(format = 'parquet')
