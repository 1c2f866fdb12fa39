WITH v AS (
  SELECT 'category' AS column_name, category AS variant, COUNT(*) AS n_rows FROM shop_sales WHERE category IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'region', region, COUNT(*) FROM shop_sales WHERE region IS NOT NULL GROUP BY 2),
c AS (SELECT *, lower(trim(nfc_normalize(variant), E' \t\n\r\x0b\x0c')) AS canonical FROM v)
SELECT column_name, canonical, variant, n_rows FROM c
WHERE (column_name, canonical) IN (SELECT column_name, canonical FROM c GROUP BY ALL HAVING COUNT(*) >= 2)
