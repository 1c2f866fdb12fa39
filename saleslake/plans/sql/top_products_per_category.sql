WITH t AS (
  SELECT category, product_name,
         CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS total_revenue,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity
  FROM shop_sales WHERE category IS NOT NULL AND product_name IS NOT NULL GROUP BY category, product_name),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_name COLLATE "C") AS rank FROM t)
SELECT category, CAST(rank AS INTEGER) AS rank, product_name, total_revenue, total_quantity FROM r WHERE rank <= 10
