-- uses: history_values
-- The leaf that each customer reaches in each saved tree.
WITH RECURSIVE inputs AS (
    SELECT split, customer_id, feature, x FROM history_values SEMI JOIN tree_nodes USING (feature)
    UNION ALL
    SELECT split, customer_id, tested.feature, coalesce(tested.feature = code.feature || '_' || x::INT, false)::INT
    FROM (SELECT * FROM history_values WHERE is_code) AS code
    JOIN (SELECT DISTINCT feature FROM tree_nodes) AS tested
        ON regexp_extract(tested.feature, '^(.*)_-?\d+$', 1) = code.feature
), walks AS (
    SELECT split, customer_id, algorithm, fold, tree_no,
           CASE WHEN x IS NULL THEN missing_node WHEN x < threshold THEN yes_node ELSE no_node END AS node_no
    FROM tree_nodes JOIN inputs USING (feature)
    WHERE tree_nodes.node_no = 0
    UNION ALL
    SELECT split, customer_id, algorithm, fold, tree_no,
           CASE WHEN x IS NULL THEN missing_node WHEN x < threshold THEN yes_node ELSE no_node END
    FROM walks JOIN tree_nodes USING (algorithm, fold, tree_no, node_no)
    JOIN inputs USING (split, customer_id, feature)
)
SELECT split, customer_id, algorithm, fold, tree_no, leaf_value
FROM walks JOIN tree_nodes USING (algorithm, fold, tree_no, node_no)
WHERE yes_node = -1
UNION ALL
SELECT split, customer_id, unnest(stumps, recursive := true)
FROM (SELECT split, customer_id,
             (SELECT list({'algorithm': algorithm, 'fold': fold, 'tree_no': tree_no, 'leaf_value': leaf_value})
              FROM tree_nodes WHERE node_no = 0 AND yes_node = -1) AS stumps
      FROM history_values WHERE feature = 's_2_count')
