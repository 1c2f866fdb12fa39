WITH d AS (SELECT sale_date, CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS day_revenue
           FROM shop_sales WHERE sale_date IS NOT NULL GROUP BY sale_date),
c AS (SELECT CAST(unnest(generate_series(MIN(sale_date), MAX(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM d),
f AS (SELECT c.sale_date, COALESCE(d.day_revenue, 0) AS day_revenue FROM c LEFT JOIN d USING (sale_date))
SELECT sale_date, CAST(day_revenue AS DECIMAL(31,2)) AS day_revenue,
       CAST(SUM(day_revenue) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM f
