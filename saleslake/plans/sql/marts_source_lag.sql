WITH m AS (SELECT DISTINCT TRY_CAST(substr(object_key, 11, 10) AS DATE) AS d FROM lake_objects
           WHERE regexp_matches(object_key, '^processed/[0-9]{4}-[0-9]{2}-[0-9]{2}/.+$')),
s AS (SELECT DISTINCT CAST(substr(object_key, 5, 10) AS DATE) AS d FROM lake_objects
      WHERE regexp_matches(object_key, '^raw/[0-9]{4}-[0-9]{2}-[0-9]{2}/sales\.csv$') AND TRY_CAST(substr(object_key, 5, 10) AS DATE) IS NOT NULL)
SELECT m.d AS run_date, (SELECT MAX(s.d) FROM s WHERE s.d <= m.d) AS snapshot_date,
       CAST(m.d - (SELECT MAX(s.d) FROM s WHERE s.d <= m.d) AS INTEGER) AS lag_days
FROM m WHERE m.d IS NOT NULL
