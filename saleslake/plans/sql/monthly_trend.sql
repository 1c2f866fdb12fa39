SELECT strftime(sale_date, '%Y-%m') AS month,
       CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS total_revenue,
       COUNT(id) AS orders, COUNT(DISTINCT sale_date) AS days_with_sales
FROM shop_sales WHERE sale_date IS NOT NULL GROUP BY 1
