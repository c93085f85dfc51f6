-- uses: scores
SELECT algorithm, fold, target, predicted, count(customer_id) AS n_customers
FROM (SELECT DISTINCT algorithm, fold, unnest([0, 0, 1, 1]) AS target, unnest([0, 1, 0, 1]) AS predicted FROM scores)
LEFT JOIN (SELECT *, (prediction > 0.5)::INT AS predicted FROM scores) USING (algorithm, fold, target, predicted)
GROUP BY algorithm, fold, target, predicted
