SELECT *, n_statements / sum(n_statements) OVER (PARTITION BY month_start) AS statement_share
FROM (SELECT date_trunc('month', s_2)::DATE AS month_start, target, count(DISTINCT statement_id) AS n_statements,
             count(DISTINCT customer_id) AS n_customers
      FROM train_statements JOIN train_labels USING (customer_id)
      GROUP BY month_start, target)
