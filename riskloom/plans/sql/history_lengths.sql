SELECT n_dates, count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS customer_share
FROM (SELECT count(DISTINCT s_2) AS n_dates
      FROM train_statements JOIN train_labels USING (customer_id) GROUP BY customer_id)
GROUP BY n_dates
