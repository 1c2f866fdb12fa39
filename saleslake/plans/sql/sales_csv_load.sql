WITH s AS (SELECT *,
    NULLIF(regexp_replace(id, '^\s+|\s+$', '', 'g'), '') AS s_id,
    NULLIF(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '') AS s_q,
    NULLIF(regexp_replace(price, '^\s+|\s+$', '', 'g'), '') AS s_p,
    NULLIF(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '') AS s_d
  FROM sales_snapshots),
p AS (SELECT *,
    CASE WHEN regexp_full_match(s_id, '[0-9]+') THEN TRY_CAST(s_id AS BIGINT) END AS t_id,
    CASE WHEN regexp_full_match(s_q, '[+-]?[0-9]+') THEN TRY_CAST(s_q AS INTEGER) END AS t_quantity,
    CASE WHEN regexp_full_match(s_p, '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') AND abs(TRY_CAST(s_p AS DECIMAL(38,2))) <= 99999999.99 THEN TRY_CAST(s_p AS DECIMAL(10,2)) END AS t_price,
    CASE WHEN regexp_full_match(s_d, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') THEN TRY_CAST(substr(s_d, 1, 10) AS DATE) END AS t_sale_date
  FROM s),
f AS (SELECT *,
    (s_id IS NOT NULL AND t_id IS NULL) AS bad_id, (s_q IS NOT NULL AND t_quantity IS NULL) AS bad_quantity,
    (s_p IS NOT NULL AND t_price IS NULL) AS bad_price, (s_d IS NOT NULL AND t_sale_date IS NULL) AS bad_sale_date,
    COALESCE(length(product_name) > 100, false) AS long_product_name, COALESCE(length(category) > 50, false) AS long_category,
    COALESCE(length(region) > 50, false) AS long_region
  FROM p)
SELECT t_id AS id, product_name, category, t_quantity AS quantity, t_price AS price, t_sale_date AS sale_date, region,
       run_date AS snapshot_date
FROM f WHERE run_date = DATE '2025-01-10' AND NOT (bad_id OR bad_quantity OR bad_price OR bad_sale_date)
