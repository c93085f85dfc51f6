-- uses: histories
SELECT customer_id, feature, s_2_count, x_mean, x_std, x_min, x_max, x_first, x_last, x_diff1, x_mean_last_3m
FROM histories WHERE split = 'test' AND NOT is_code
