WITH p AS (SELECT CAST(loaded_at AS DATE) AS load_date,
                  CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(sale_date AS DATE) END AS d
           FROM sales_inserts)
SELECT load_date, COUNT(*) AS n_rows, MAX(load_date - d)::INTEGER AS max_lateness,
       COUNT(*) FILTER (WHERE load_date - d > 7) AS rows_over_7_days, AVG(load_date - d)::DOUBLE AS mean_lateness
FROM p WHERE d IS NOT NULL GROUP BY load_date
