WITH d AS (SELECT MAX(CAST(substr(object_key, 5, 10) AS DATE)) AS d FROM lake_objects
           WHERE regexp_matches(object_key, '^raw/[0-9]{4}-[0-9]{2}-[0-9]{2}/sales\.csv$'))
SELECT run_date AS snapshot_date, id, product_name, category, quantity, price, sale_date, region
FROM sales_snapshots, d WHERE run_date = d.d
