SELECT presence, target, count(*) AS n_customers, 100 * count(*) / sum(count(*)) OVER () AS percent_of_all
FROM (SELECT count(DISTINCT statement_id) AS presence, target
      FROM train_statements JOIN train_labels USING (customer_id) GROUP BY customer_id, target)
GROUP BY presence, target
