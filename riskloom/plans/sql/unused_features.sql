SELECT DISTINCT algorithm, feature, 0::DOUBLE AS mean_importance
FROM tree_inputs ANTI JOIN (SELECT * FROM tree_nodes WHERE yes_node <> -1) USING (algorithm, feature)
