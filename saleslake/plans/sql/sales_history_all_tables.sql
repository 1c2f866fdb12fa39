WITH h AS (
    SELECT 'shop_sales' AS source, sale_date AS day, quantity AS units, price, 0::DECIMAL(5,2) AS discount FROM shop_sales
    UNION ALL
    SELECT 'sales_2023', sale_date, quantity, price, 0 FROM sales_2023
    UNION ALL
    SELECT 'sales_archive', sold_on, units, unit_price, 0 FROM sales_archive
    UNION ALL
    SELECT 'web_sales', CAST(ordered_at AS DATE), quantity, price, COALESCE(CAST(discount AS DECIMAL(5,2)), 0) FROM web_sales),
t AS (
    SELECT source, CAST(date_trunc('month', day) AS DATE) AS sale_month, COUNT(*) AS n_rows,
           CAST(COALESCE(SUM(units), 0) AS BIGINT) AS total_quantity,
           COALESCE(SUM(CAST(units AS DECIMAL(10,0)) * price * CAST(1 - discount AS DECIMAL(6,2))), 0) AS revenue
    FROM h GROUP BY source, date_trunc('month', day))
SELECT source, sale_month, n_rows, total_quantity, CAST(round_even(revenue, 2) AS DECIMAL(31,2)) AS total_revenue
FROM t
