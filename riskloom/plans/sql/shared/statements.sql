-- uses: delivered
-- Distinct statements; r counts back from a customer's latest, and n is their number.
SELECT *, row_number() OVER (PARTITION BY split, customer_id ORDER BY s_2 DESC, statement_id DESC) AS r,
       count(*) OVER (PARTITION BY split, customer_id) AS n
FROM (SELECT DISTINCT split, statement_id, customer_id, s_2 FROM delivered)
