-- uses: delivered_cells
SELECT feature, target, coalesce(x::INT::VARCHAR, 'missing') AS level_name, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, target) AS level_share
FROM delivered_cells JOIN train_labels USING (customer_id)
WHERE split = 'train' AND is_code
GROUP BY feature, target, x
