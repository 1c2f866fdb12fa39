SELECT product_name, list_sort(list(DISTINCT category)) AS categories, COUNT(*) AS n_rows
FROM shop_sales WHERE product_name IS NOT NULL AND category IS NOT NULL
GROUP BY product_name HAVING COUNT(DISTINCT category) >= 2
