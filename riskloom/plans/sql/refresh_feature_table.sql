-- uses: history_values
WITH actions AS (
    SELECT customer_id,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
               AS merge_action
    FROM (SELECT customer_id, s_2 >= date_trunc('month', max(s_2) OVER ()) AS is_new FROM test_statements)
    GROUP BY customer_id
)
SELECT * REPLACE (s_2_count::BIGINT AS s_2_count, b_38_nunique::BIGINT AS b_38_nunique)
FROM (SELECT actions.*, feature, x FROM actions JOIN history_values USING (customer_id) WHERE split = 'test')
PIVOT (max(x) FOR feature IN ('s_2_count', 'b_38_nunique', 'p_2_last', 'p_2_mean', 'p_2_median', 'p_2_lag1',
                              'b_2_mean_last_6m', 'b_7_inc_6m_3m'))
