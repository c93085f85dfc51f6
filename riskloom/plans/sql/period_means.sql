-- uses: histories
SELECT split, customer_id, feature, x_mean_last_3m, x_mean_last_6m, x_mean_3m_before_last_3m,
       x_mean_6m_before_last_6m
FROM histories WHERE NOT is_code
