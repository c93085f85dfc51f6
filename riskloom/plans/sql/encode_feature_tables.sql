-- uses: history_values, history_indicators
SELECT split, customer_id, indicator, coalesce(x = code, false)::INT AS flag
FROM history_values JOIN history_indicators USING (feature)
