-- uses: statement_scores
SELECT fold, customer_id, prediction FROM statement_scores WHERE r = 1
