-- uses: histories
SELECT split, customer_id, feature, x_diff1 FROM histories WHERE NOT is_code
