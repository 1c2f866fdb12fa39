SELECT id, product_name, category, quantity, price, sale_date, region, COUNT(*) AS copies
FROM shop_sales GROUP BY ALL HAVING COUNT(*) > 1
