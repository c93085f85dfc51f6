SELECT s_2, target, if(target = 1, 'Default', 'Paid') AS label_name, count(*) AS n_rows
FROM train_statements JOIN train_labels USING (customer_id)
GROUP BY s_2, target
