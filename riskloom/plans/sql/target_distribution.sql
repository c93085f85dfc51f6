WITH classes AS (
    SELECT target, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers, 20 - 19 * target AS weight
    FROM train_statements JOIN train_labels USING (customer_id)
    GROUP BY target
)
SELECT target, if(target = 1, 'Default', 'Paid') AS label_name, n_rows, n_rows / sum(n_rows) OVER () AS row_share,
       round_even(10000 * n_rows / (SELECT sum(n_rows) FROM classes), 0) / 100 AS row_percent, n_customers,
       n_customers * weight / sum(n_customers * weight) OVER () AS population_share
FROM classes
