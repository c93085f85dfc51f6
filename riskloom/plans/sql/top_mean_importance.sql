WITH means AS (
    SELECT algorithm, feature, count(DISTINCT fold)::INT AS folds_used,
           count(*) / if(algorithm = 'shallow', folds_used, n_models) AS mean_importance
    FROM tree_nodes
    JOIN (SELECT algorithm, count(DISTINCT fold) AS n_models FROM tree_nodes GROUP BY algorithm) USING (algorithm)
    WHERE yes_node <> -1
    GROUP BY algorithm, feature, n_models
)
SELECT *, (row_number() OVER (PARTITION BY algorithm ORDER BY mean_importance DESC, feature))::INT AS importance_rank
FROM means
QUALIFY importance_rank <= 150
