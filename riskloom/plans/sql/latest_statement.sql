-- uses: cells
SELECT split, customer_id, feature, statement_id, s_2, x FROM cells WHERE r = 1
