SELECT algorithm, feature, count(*) FILTER (fold = 0) AS fold_0, count(*) FILTER (fold = 1) AS fold_1,
       count(*) FILTER (fold = 2) AS fold_2, count(*) FILTER (fold = 3) AS fold_3,
       count(*) FILTER (fold = 4) AS fold_4
FROM tree_nodes WHERE yes_node <> -1
GROUP BY algorithm, feature
