SELECT DISTINCT 'sales' AS table_name, 'csv' AS format,
       CAST(regexp_extract(object_key, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/sales\.csv$', 1) AS DATE) AS run_date
FROM lake_objects WHERE regexp_matches(object_key, '^raw/[0-9]{4}-[0-9]{2}-[0-9]{2}/sales\.csv$')
