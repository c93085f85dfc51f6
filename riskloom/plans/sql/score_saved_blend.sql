-- uses: tree_leaves, history_woe
WITH members AS (
    SELECT customer_id, 0.4 AS weight, sum(leaf_value) AS log_odds
    FROM tree_leaves
    WHERE split = 'test' AND (algorithm, fold) IN (('large_leaf', 0), ('shallow', 4))
    GROUP BY customer_id, algorithm
    UNION ALL
    SELECT customer_id, 0.2,
           sum(coefficient * woe) + (SELECT coefficient FROM scorecard_weights
                                     WHERE scorecard = 'history' AND fold = 3 AND feature = 'intercept')
    FROM history_woe JOIN scorecard_weights USING (feature)
    WHERE split = 'test' AND scorecard = 'history' AND fold = 3
    GROUP BY customer_id
)
SELECT customer_id, sum(weight / (1 + exp(-log_odds))) AS prediction FROM members GROUP BY customer_id
