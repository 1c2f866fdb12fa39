SELECT COUNT(DISTINCT category) AS categories, COUNT(DISTINCT region) AS regions,
       LEAST(COUNT(DISTINCT product_name), 10) AS top_products
FROM shop_sales
