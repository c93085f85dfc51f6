-- uses: histories
SELECT fold, customer_id, if(fold = own_fold, 'valid', 'train') AS fold_role, target, s_2_count, x_last AS p_2_last
FROM (SELECT DISTINCT customer_id, fold AS own_fold, unnest([0, 1, 2, 3, 4]) AS fold
      FROM validation_scores WHERE algorithm = 'shallow')
JOIN train_labels USING (customer_id)
JOIN histories USING (customer_id)
WHERE split = 'train' AND feature = 'p_2'
