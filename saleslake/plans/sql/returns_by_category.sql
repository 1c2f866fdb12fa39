SELECT category,
       CAST(-COALESCE(SUM(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       CAST(-COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price) FILTER (WHERE quantity < 0), 0) AS DECIMAL(31,2)) AS refunded,
       COUNT(*) FILTER (WHERE quantity < 0) AS return_rows,
       CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price) FILTER (WHERE quantity > 0), 0) AS DECIMAL(31,2)) AS gross_revenue
FROM shop_sales WHERE category IS NOT NULL GROUP BY category
