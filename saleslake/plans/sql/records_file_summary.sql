WITH r AS (SELECT line_id, source_file, line,
                  CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok FROM sales_records),
k AS (SELECT *,
        CASE WHEN ok THEN json_type(line, '$.id') END AS k_id, CASE WHEN ok THEN json_type(line, '$.quantity') END AS k_q,
        CASE WHEN ok THEN json_type(line, '$.price') END AS k_p, CASE WHEN ok THEN json_type(line, '$.sale_date') END AS k_d,
        CASE WHEN ok THEN json_type(line, '$.product_name') END AS k_n, CASE WHEN ok THEN json_type(line, '$.category') END AS k_c,
        CASE WHEN ok THEN json_type(line, '$.region') END AS k_r
      FROM r),
t AS (SELECT *,
        CASE WHEN k_id IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.id')::VARCHAR AS BIGINT) END AS t_id,
        CASE WHEN k_q IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.quantity')::VARCHAR AS INTEGER)
             WHEN k_q = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.quantity'), '[+-]?[0-9]+')
             THEN TRY_CAST(json_extract_string(line, '$.quantity') AS INTEGER) END AS t_q,
        CASE WHEN k_p IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(round_even(TRY_CAST(json_extract(line, '$.price')::VARCHAR AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS t_p,
        CASE WHEN k_d = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.sale_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(json_extract_string(line, '$.sale_date') AS DATE)
             WHEN k_d IN ('BIGINT', 'UBIGINT')
             THEN CAST(DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract(line, '$.sale_date')::VARCHAR AS BIGINT) / 86400000) AS INTEGER) AS DATE) END AS t_d,
        CASE WHEN k_n = 'VARCHAR' THEN json_extract_string(line, '$.product_name') END AS t_n,
        CASE WHEN k_c = 'VARCHAR' THEN json_extract_string(line, '$.category') END AS t_c,
        CASE WHEN k_r = 'VARCHAR' THEN json_extract_string(line, '$.region') END AS t_r
      FROM k),
v AS (SELECT *, ok AND NOT (
        (COALESCE(k_id, 'NULL') <> 'NULL' AND t_id IS NULL) OR (COALESCE(k_q, 'NULL') <> 'NULL' AND t_q IS NULL)
        OR (COALESCE(k_p, 'NULL') <> 'NULL' AND t_p IS NULL) OR (COALESCE(k_d, 'NULL') <> 'NULL' AND t_d IS NULL)
        OR (COALESCE(k_n, 'NULL') <> 'NULL' AND t_n IS NULL) OR (COALESCE(k_c, 'NULL') <> 'NULL' AND t_c IS NULL)
        OR (COALESCE(k_r, 'NULL') <> 'NULL' AND t_r IS NULL)) AS loads
      FROM t)
SELECT source_file, COUNT(*) AS n_lines, COUNT(DISTINCT line_id) AS n_distinct,
       COUNT(*) FILTER (WHERE NOT ok) AS n_malformed, COUNT(*) FILTER (WHERE NOT loads) AS n_rejected
FROM v GROUP BY source_file
