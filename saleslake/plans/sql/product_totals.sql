SELECT product_name,
       CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS total_revenue,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity
FROM shop_sales WHERE product_name IS NOT NULL GROUP BY product_name
