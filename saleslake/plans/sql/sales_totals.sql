SELECT CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS total_revenue,
       COUNT(*) AS total_rows
FROM shop_sales
