WITH customers AS (
    SELECT customer_id, count(DISTINCT month) AS months, min(month) AS entered, max(month) AS left_at,
           min(min(month)) OVER () AS opening, max(max(month)) OVER () AS closing
    FROM (SELECT customer_id, date_trunc('month', s_2) AS month FROM train_statements)
    GROUP BY customer_id
)
SELECT CASE WHEN months = date_diff('month', opening, closing) + 1 THEN 'full'
            WHEN entered = opening AND left_at = closing THEN 'gaps'
            WHEN left_at = closing THEN 'late_entry'
            WHEN entered = opening THEN 'early_exit'
            ELSE 'late_and_early' END AS history_kind,
       count(*) AS n_customers, sum(target)::BIGINT AS n_defaults, avg(target) AS default_rate,
       avg(months) AS mean_months
FROM customers JOIN train_labels USING (customer_id)
GROUP BY history_kind
