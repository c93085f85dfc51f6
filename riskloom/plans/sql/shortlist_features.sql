-- uses: history_values
SELECT *
FROM (SELECT customer_id, target, feature, x
      FROM history_values JOIN train_labels USING (customer_id) WHERE split = 'train')
PIVOT (max(x) FOR feature IN (
    'b_1_last', 'b_2_mean_last_6m', 'b_3_last_last_sub_first', 'b_4_last_last_sub_first', 'b_7_mean_last_3m',
    'd_127_mean', 'd_39_last', 'd_41_last_last_sub_first', 'd_42_min', 'd_44_mean_last_6m', 'p_2_last',
    'p_2_mean', 'r_1_last', 'r_1_mean_last_3m', 'r_2_last', 'r_3_mean', 's_3_max'))
