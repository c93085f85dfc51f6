-- uses: history_woe
SELECT split, customer_id, feature || '_woe' AS column_name, woe FROM history_woe
