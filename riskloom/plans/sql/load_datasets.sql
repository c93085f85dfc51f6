-- uses: delivered, statements
WITH nans AS (
    SELECT split, count(*) FILTER (isnan(x)) AS nan_cells
    FROM (SELECT DISTINCT split, statement_id, COLUMNS(* EXCLUDE (split, statement_id, customer_id, s_2))::DOUBLE
          FROM delivered)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (split, statement_id))))
    GROUP BY split
)
SELECT split, rows_read, count(*) AS rows_stored, rows_read - count(*) AS copies_dropped, nan_cells,
       count(DISTINCT customer_id) AS customers,
       count(*) - count(DISTINCT (customer_id, s_2)) AS same_date_statements,
       count(*) FILTER (r = 14) AS long_histories,
       if(split = 'train', count(*) FILTER (r = 1 AND target IS NULL), NULL) AS unlabelled_customers,
       if(split = 'train', (SELECT count(*) FROM train_labels ANTI JOIN train_statements USING (customer_id)), NULL)
           AS orphan_labels
FROM statements
JOIN nans USING (split)
JOIN (SELECT split, count(*) AS rows_read FROM delivered GROUP BY split) USING (split)
LEFT JOIN train_labels USING (customer_id)
GROUP BY split, rows_read, nan_cells
