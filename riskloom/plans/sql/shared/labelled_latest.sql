-- uses: cells
-- The features on each labelled train customer's latest statement.
SELECT customer_id, target, feature, is_code, x
FROM cells JOIN train_labels USING (customer_id)
WHERE split = 'train' AND r = 1
