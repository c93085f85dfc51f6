-- uses: delivered
SELECT split, count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE train_statements)) AS n_columns,
       count(DISTINCT customer_id) AS n_customers, min(s_2) AS first_date, max(s_2) AS last_date,
       max(min(s_2)) OVER () <= min(max(s_2)) OVER () AS dates_overlap
FROM delivered
GROUP BY split
