SELECT s_2, isodow(s_2)::INT AS day_of_week, count(DISTINCT customer_id) AS n_customers
FROM train_statements JOIN train_labels USING (customer_id)
GROUP BY s_2
