WITH r AS (
    SELECT category, region, product_name, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
           quantity, CAST(quantity AS DECIMAL(10,0)) * price AS revenue
    FROM shop_sales),
g AS (
    SELECT category, region, product_name, sale_month, COUNT(*) AS n_rows,
           CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
           CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(31,2)) AS total_revenue,
           GROUPING(category) AS no_category, GROUPING(region) AS no_region,
           GROUPING(product_name) AS no_product, GROUPING(sale_month) AS no_month
    FROM r GROUP BY CUBE (category, region, product_name, sale_month))
SELECT category, region, product_name, sale_month, n_rows, total_quantity, total_revenue
FROM g
WHERE (no_category = 1 OR category IS NOT NULL) AND (no_region = 1 OR region IS NOT NULL)
  AND (no_product = 1 OR product_name IS NOT NULL) AND (no_month = 1 OR sale_month IS NOT NULL)
  AND n_rows > 0 AND 100 * n_rows >= (SELECT COUNT(*) FROM shop_sales)
