WITH lines AS (SELECT DISTINCT line_id, source_file, line FROM sales_records
               WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
keys AS (SELECT line_id, source_file, e.key AS json_key, arg_max(e.type, e.id) AS type
         FROM lines, json_each(lines.line) e GROUP BY ALL),
counts AS (SELECT source_file, json_key,
                  CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
                  COUNT(*) AS n
           FROM keys GROUP BY ALL),
files AS (SELECT source_file, LAG(source_file) OVER (ORDER BY source_file) AS previous
          FROM (SELECT DISTINCT source_file FROM sales_records)),
wanted AS (SELECT f.source_file, f.previous, c.json_key, c.json_type
           FROM files f JOIN counts c ON c.source_file = f.source_file OR c.source_file = f.previous GROUP BY ALL)
SELECT w.source_file, w.json_key, w.json_type, COALESCE(c.n, 0) AS n_lines,
       CASE WHEN w.previous IS NULL THEN 'first' WHEN p.n IS NULL THEN 'new' WHEN c.n IS NULL THEN 'lost' ELSE 'kept' END AS change
FROM wanted w
LEFT JOIN counts c ON (c.source_file, c.json_key, c.json_type) = (w.source_file, w.json_key, w.json_type)
LEFT JOIN counts p ON (p.source_file, p.json_key, p.json_type) = (w.previous, w.json_key, w.json_type)
