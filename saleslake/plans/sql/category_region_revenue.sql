SELECT category, region,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS total_revenue,
       COUNT(id) AS orders
FROM shop_sales WHERE category IS NOT NULL AND region IS NOT NULL GROUP BY category, region
