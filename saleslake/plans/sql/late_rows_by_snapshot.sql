WITH d AS (SELECT run_date, LAG(run_date) OVER (ORDER BY run_date) AS previous_date FROM (SELECT DISTINCT run_date FROM sales_snapshots)),
i AS (SELECT run_date, id, MIN(CASE WHEN regexp_full_match(substr(sale_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(sale_date, 1, 10) AS DATE) END) AS e
      FROM sales_snapshots WHERE id IS NOT NULL GROUP BY ALL),
n AS (SELECT d.run_date, d.previous_date, i.id, i.e FROM i JOIN d USING (run_date)
      WHERE d.previous_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM i i2 WHERE i2.run_date = d.previous_date AND i2.id = i.id))
SELECT d.run_date, d.previous_date, COUNT(n.id) AS n_new, COUNT(*) FILTER (WHERE n.e < d.previous_date) AS n_late
FROM d LEFT JOIN n USING (run_date) WHERE d.previous_date IS NOT NULL GROUP BY d.run_date, d.previous_date
