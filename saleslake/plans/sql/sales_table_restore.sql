WITH d AS (SELECT DISTINCT * FROM shop_sales)
SELECT id, product_name, category, quantity, price, sale_date, region
FROM d
WHERE id IN (SELECT id FROM d GROUP BY id HAVING COUNT(*) = 1)
  AND product_name IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
  AND sale_date IS NOT NULL AND region IS NOT NULL
  AND length(product_name) <= 100 AND length(category) <= 50 AND length(region) <= 50
