-- uses: tree_leaves
SELECT algorithm, fold, customer_id, 1 / (1 + exp(-sum(leaf_value))) AS prediction
FROM tree_leaves WHERE split = 'test'
GROUP BY algorithm, fold, customer_id
