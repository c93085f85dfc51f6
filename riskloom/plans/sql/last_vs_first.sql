-- uses: histories
SELECT split, customer_id, feature, x_last_last_sub_first, x_last_last_div_first FROM histories WHERE NOT is_code
