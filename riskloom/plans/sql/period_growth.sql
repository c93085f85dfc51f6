-- uses: histories
SELECT split, customer_id, feature, x_inc_6m_3m, x_inc_12m_6m, x_inc_last3m_first3m
FROM histories WHERE NOT is_code
