-- uses: cells
SELECT statement_id, customer_id, s_2, target, if(target = 1, 'Default', 'Paid') AS label_name,
       if(target = 1, 1, 20) AS weight, n_missing
FROM train_statements
JOIN train_labels USING (customer_id)
JOIN (SELECT statement_id, (count(*) - count(x))::INT AS n_missing FROM cells WHERE split = 'train' GROUP BY ALL)
    USING (statement_id)
