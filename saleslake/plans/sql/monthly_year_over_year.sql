WITH m AS (SELECT category, year(sale_date) * 12 + month(sale_date) - 1 AS mi,
                  CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS revenue
           FROM shop_sales WHERE category IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT a.category, printf('%04d-%02d', a.mi // 12, a.mi % 12 + 1) AS month, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON a.category = b.category AND b.mi = a.mi - 12
