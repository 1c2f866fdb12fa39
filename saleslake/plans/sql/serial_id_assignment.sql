SELECT ROW_NUMBER() OVER (ORDER BY loaded_at NULLS FIRST, batch_id NULLS FIRST, line_no NULLS FIRST, region NULLS FIRST, sale_date NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST, category NULLS FIRST, product_name NULLS FIRST) AS row_id,
       batch_id, line_no, loaded_at, region, sale_date, price, quantity, category, product_name
FROM sales_inserts
