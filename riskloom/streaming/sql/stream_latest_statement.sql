-- uses: cells
SELECT customer_id, statement_id, s_2, max(x) FILTER (feature = 'p_2') AS p_2,
       (max(x) FILTER (feature = 'b_38'))::INT AS b_38, (count(*) - count(x))::INT AS n_missing
FROM cells WHERE split = 'test' AND r = 1
GROUP BY customer_id, statement_id, s_2
