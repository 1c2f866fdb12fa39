WITH d AS (SELECT run_date, LAG(run_date) OVER (ORDER BY run_date) AS previous_date FROM (SELECT DISTINCT run_date FROM sales_snapshots)),
s AS (SELECT run_date, id, any_value(quantity) AS quantity, any_value(price) AS price FROM sales_snapshots
      WHERE id IS NOT NULL GROUP BY run_date, id HAVING COUNT(*) = 1)
SELECT d.run_date, d.previous_date, n.id, o.quantity AS old_quantity, n.quantity AS new_quantity, o.price AS old_price, n.price AS new_price
FROM d JOIN s n ON n.run_date = d.run_date JOIN s o ON o.run_date = d.previous_date AND o.id = n.id
WHERE o.quantity IS DISTINCT FROM n.quantity OR o.price IS DISTINCT FROM n.price
