-- uses: statements
SELECT split, customer_id, statement_id, s_2 FROM statements WHERE n = 1
