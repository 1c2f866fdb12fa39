WITH d AS (SELECT sale_date, CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS day_revenue
           FROM shop_sales WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT sale_date, day_revenue, CAST(SUM(day_revenue) OVER (ORDER BY sale_date) AS DECIMAL(38,2)) AS running_revenue FROM d
