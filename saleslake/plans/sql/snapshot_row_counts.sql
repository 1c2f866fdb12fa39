SELECT run_date, COUNT(*) AS n_rows, COUNT(DISTINCT id) AS distinct_ids FROM sales_snapshots GROUP BY run_date
