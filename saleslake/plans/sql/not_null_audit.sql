SELECT column_name, violations FROM (
  SELECT COUNT(*) FILTER (WHERE id IS NULL) AS id, COUNT(*) FILTER (WHERE product_name IS NULL) AS product_name,
         COUNT(*) FILTER (WHERE category IS NULL) AS category, COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity,
         COUNT(*) FILTER (WHERE price IS NULL) AS price, COUNT(*) FILTER (WHERE sale_date IS NULL) AS sale_date,
         COUNT(*) FILTER (WHERE region IS NULL) AS region FROM shop_sales)
UNPIVOT (violations FOR column_name IN (id, product_name, category, quantity, price, sale_date, region))
