-- Every sales row with its exact revenue.
SELECT id, product_name, category, quantity, price, sale_date, region,
       CAST(CAST(quantity AS DECIMAL(10,0)) * price AS DECIMAL(21,2)) AS revenue
FROM shop_sales
