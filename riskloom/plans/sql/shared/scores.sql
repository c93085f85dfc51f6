-- The usable out-of-fold scores of labelled customers.
SELECT DISTINCT algorithm, fold, customer_id, target, prediction
FROM validation_scores JOIN train_labels USING (customer_id)
WHERE NOT isnan(prediction)
