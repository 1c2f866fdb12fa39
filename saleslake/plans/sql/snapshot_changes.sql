WITH d AS (SELECT run_date, LAG(run_date) OVER (ORDER BY run_date) AS previous_date FROM (SELECT DISTINCT run_date FROM sales_snapshots)),
c AS (SELECT run_date, id, product_name, category, quantity, price, sale_date, region, COUNT(*) AS n FROM sales_snapshots GROUP BY ALL),
now AS (SELECT d.run_date, d.previous_date, c.* EXCLUDE (run_date) FROM c JOIN d USING (run_date) WHERE d.previous_date IS NOT NULL),
bef AS (SELECT d.run_date, d.previous_date, c.* EXCLUDE (run_date) FROM c JOIN d ON c.run_date = d.previous_date),
j AS (SELECT COALESCE(now.run_date, bef.run_date) AS run_date, COALESCE(now.previous_date, bef.previous_date) AS previous_date,
             COALESCE(now.id, bef.id) AS id, now.n AS n_now, bef.n AS n_bef
      FROM now FULL OUTER JOIN bef ON now.run_date = bef.run_date AND now.id IS NOT DISTINCT FROM bef.id
        AND now.product_name IS NOT DISTINCT FROM bef.product_name AND now.category IS NOT DISTINCT FROM bef.category
        AND now.quantity IS NOT DISTINCT FROM bef.quantity AND now.price IS NOT DISTINCT FROM bef.price
        AND now.sale_date IS NOT DISTINCT FROM bef.sale_date AND now.region IS NOT DISTINCT FROM bef.region),
g AS (SELECT run_date, previous_date, id, bool_or(n_now IS NOT NULL) AS a, bool_or(n_bef IS NOT NULL) AS b,
             bool_or(n_now IS DISTINCT FROM n_bef) AS diff FROM j GROUP BY ALL)
SELECT run_date, previous_date, id, CASE WHEN a AND NOT b THEN 'added' WHEN b AND NOT a THEN 'removed' ELSE 'changed' END AS change
FROM g WHERE (a <> b) OR diff
