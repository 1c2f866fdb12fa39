-- Each insert row with the newest file of its batch that had landed, then counted per file.
WITH r AS (SELECT row_number() OVER () AS n, * FROM sales_inserts),
m AS (SELECT r.batch_id, r.line_no, f.file_name,
             row_number() OVER (PARTITION BY r.n ORDER BY f.landed_at DESC, f.file_name DESC) AS k
      FROM r LEFT JOIN insert_files f ON f.batch_id = r.batch_id AND f.landed_at <= r.loaded_at),
c AS (SELECT batch_id, file_name, COUNT(DISTINCT line_no) AS n_loaded,
             COUNT(*) - COUNT(DISTINCT line_no) AS n_repeated
      FROM m WHERE k = 1 GROUP BY ALL)
SELECT f.file_name, f.batch_id, f.landed_at, f.n_lines, COALESCE(n_loaded, 0), COALESCE(n_repeated, 0),
       CASE WHEN COALESCE(n_loaded, 0) = 0 THEN 'missing' WHEN n_loaded < n_lines THEN 'short'
            WHEN n_loaded > n_lines THEN 'over' ELSE 'complete' END
FROM insert_files f LEFT JOIN c USING (file_name)
UNION ALL
SELECT NULL, batch_id, NULL, NULL, n_loaded, n_repeated, 'unannounced' FROM c WHERE file_name IS NULL
