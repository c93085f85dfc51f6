-- uses: delivered, delivered_cells
WITH counts AS (
    SELECT split, feature AS column_name, is_code, count(x) AS n_present, count(*) - count(x) AS n_missing
    FROM delivered_cells GROUP BY ALL
    UNION ALL
    SELECT split, unnest(['statement_id', 'customer_id', 's_2']), NULL, count(*), 0 FROM delivered GROUP BY split
)
SELECT split, column_name,
       CASE WHEN column_name = 's_2' THEN 'date' WHEN is_code IS NULL THEN 'key' WHEN is_code THEN 'categorical'
            WHEN column_type = 'TINYINT' THEN 'binary' ELSE 'numeric' END AS column_role,
       CASE if(is_code IS NULL, '', column_name[1]) WHEN 'p' THEN 'payment' WHEN 'b' THEN 'balance'
            WHEN 'd' THEN 'delinquency' WHEN 'r' THEN 'risk' WHEN 's' THEN 'spend' END AS family,
       replace(lower(column_type), 'varchar', 'string') AS data_type, n_present, n_missing
FROM counts JOIN (DESCRIBE train_statements) USING (column_name)
