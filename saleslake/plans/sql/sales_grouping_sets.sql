WITH r AS (SELECT *, CAST(quantity AS DECIMAL(10,0)) * price AS rev FROM shop_sales),
agg AS (
  SELECT 'category' AS grouping, category AS key, SUM(quantity) AS q, SUM(rev) AS v, COUNT(*) AS n FROM r WHERE category IS NOT NULL GROUP BY category
  UNION ALL SELECT 'region', region, SUM(quantity), SUM(rev), COUNT(*) FROM r WHERE region IS NOT NULL GROUP BY region
  UNION ALL SELECT 'product', product_name, SUM(quantity), SUM(rev), COUNT(*) FROM r WHERE product_name IS NOT NULL GROUP BY product_name
  UNION ALL SELECT 'day', strftime(sale_date, '%Y-%m-%d'), SUM(quantity), SUM(rev), COUNT(*) FROM r WHERE sale_date IS NOT NULL GROUP BY sale_date
  UNION ALL SELECT 'total', NULL, SUM(quantity), SUM(rev), COUNT(*) FROM r)
SELECT grouping, key, CAST(COALESCE(q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(v, 0) AS DECIMAL(31,2)) AS total_revenue, n AS n_rows
FROM agg
