-- uses: histories
SELECT split, customer_id, feature,
       x_last - x_mean AS x_last_last_sub_mean, nullif(x_last / x_mean, 'NaN') AS x_last_last_div_mean,
       x_last - x_std AS x_last_last_sub_std, nullif(x_last / x_std, 'NaN') AS x_last_last_div_std,
       x_last - x_median AS x_last_last_sub_median, nullif(x_last / x_median, 'NaN') AS x_last_last_div_median,
       x_last - x_min AS x_last_last_sub_min, nullif(x_last / x_min, 'NaN') AS x_last_last_div_min,
       x_last - x_max AS x_last_last_sub_max, nullif(x_last / x_max, 'NaN') AS x_last_last_div_max
FROM histories WHERE NOT is_code
