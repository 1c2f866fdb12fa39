WITH l AS (SELECT batch_id, line_no, region, sale_date, price, quantity, category, product_name,
                  COUNT(*) AS k, MIN(loaded_at) AS lo, MAX(loaded_at) AS hi
           FROM sales_inserts GROUP BY ALL)
SELECT batch_id, SUM(k)::BIGINT AS n_rows, COUNT(*) AS n_lines, MAX(k) AS deliveries,
       MIN(lo) AS first_loaded_at, MAX(hi) AS last_loaded_at
FROM l GROUP BY batch_id HAVING MAX(k) > 1
