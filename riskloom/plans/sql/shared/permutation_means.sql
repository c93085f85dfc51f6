-- The mean score difference per algorithm and reported feature.
SELECT algorithm, feature, count(score_diff)::INT AS n_folds, avg(score_diff ORDER BY score_diff) AS mean_diff
FROM (SELECT DISTINCT * FROM permutation_reports)
GROUP BY algorithm, feature
