-- uses: histories
SELECT split, customer_id, feature, x_first::INT AS x_first, x_last::INT AS x_last, x_nunique, s_2_count
FROM histories WHERE is_code
