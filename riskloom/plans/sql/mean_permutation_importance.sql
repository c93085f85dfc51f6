-- uses: permutation_means
SELECT *, (row_number() OVER (PARTITION BY algorithm ORDER BY mean_diff NULLS LAST, feature))::INT AS importance_rank
FROM permutation_means
