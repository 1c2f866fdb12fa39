WITH t AS (SELECT COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS rev, COUNT(*) AS n FROM shop_sales),
     c AS (SELECT category, CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS total_revenue,
                  COUNT(*) AS n FROM shop_sales WHERE category IS NOT NULL GROUP BY category)
SELECT c.category, c.total_revenue,
       CASE WHEN t.rev <> 0 THEN CAST(c.total_revenue AS DOUBLE) / CAST(t.rev AS DOUBLE) END AS revenue_share,
       CAST(c.n AS DOUBLE) / t.n AS row_share
FROM c, t
