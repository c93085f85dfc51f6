-- uses: statement_scores
SELECT statement_id, customer_id, s_2, prediction, r = 1 AS is_current FROM statement_scores WHERE fold = 3
