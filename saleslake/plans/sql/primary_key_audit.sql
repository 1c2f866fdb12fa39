SELECT id, COUNT(*) AS n FROM shop_sales GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
