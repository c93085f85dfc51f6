-- uses: histories
SELECT split, customer_id, feature, x_mean, x_std, x_max, x_min, x_first, x_last, x_median
FROM histories WHERE NOT is_code
