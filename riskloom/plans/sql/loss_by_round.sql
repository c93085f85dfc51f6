-- uses: tree_leaves
WITH staged AS (
    SELECT algorithm, fold, tree_no, target,
           1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY algorithm, fold, customer_id ORDER BY tree_no))) AS p
    FROM tree_leaves
    JOIN train_labels USING (customer_id)
    SEMI JOIN validation_scores USING (algorithm, fold, customer_id)
    WHERE split = 'train'
)
SELECT *, row_number() OVER (PARTITION BY algorithm, fold ORDER BY log_loss, tree_no) = 1 AS is_best
FROM (SELECT algorithm, fold, tree_no, count(*) AS n_customers, avg(-ln(if(target = 1, p, 1 - p))) AS log_loss
      FROM staged GROUP BY algorithm, fold, tree_no)
