WITH p AS (SELECT region, product_name, COUNT(*) AS n FROM shop_sales
           WHERE region IS NOT NULL AND product_name IS NOT NULL GROUP BY region, product_name),
s AS (SELECT product_name, COUNT(*) AS k FROM p GROUP BY product_name)
SELECT region, COUNT(*) AS n_products, COUNT(*) FILTER (WHERE k = 1) AS n_exclusive, CAST(SUM(n) AS BIGINT) AS n_rows
FROM p JOIN s USING (product_name) GROUP BY region
