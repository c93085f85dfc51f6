-- uses: histories
SELECT split, customer_id, feature, x_lag1, x_lag2, x_lag3, x_lag6, x_lag11 FROM histories
