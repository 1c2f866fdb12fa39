WITH p AS (SELECT product_name, CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) AS DECIMAL(31,2)) AS total_revenue
           FROM shop_sales WHERE product_name IS NOT NULL GROUP BY product_name),
q AS (SELECT * FROM p WHERE total_revenue > 0),
r AS (SELECT ROW_NUMBER() OVER w AS rank, product_name, total_revenue,
             CAST(SUM(total_revenue) OVER w AS DECIMAL(38,2)) AS cumulative_revenue
      FROM q WINDOW w AS (ORDER BY total_revenue DESC, product_name COLLATE "C" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT SUM(total_revenue) AS total FROM q)
SELECT CAST(rank AS INTEGER) AS rank, product_name, total_revenue, cumulative_revenue,
       CAST(cumulative_revenue AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM r, t WHERE CAST(cumulative_revenue - total_revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.8
