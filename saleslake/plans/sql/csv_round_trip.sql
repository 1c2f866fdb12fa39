SELECT id, product_name, category, quantity, price, sale_date, region FROM shop_sales
