SELECT category, strftime(sale_date, '%Y-%m-%d') AS date,
       CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS total_revenue,
       COUNT(id) AS orders
FROM shop_sales WHERE category IS NOT NULL AND sale_date IS NOT NULL GROUP BY category, sale_date
