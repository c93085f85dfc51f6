-- uses: binned_cells, history_values
WITH located AS (
    SELECT 'latest' AS scorecard, split, feature, bin_no FROM binned_cells WHERE r = 1
    UNION ALL
    SELECT 'history', split, feature,
           coalesce(max(bin_no) FILTER (if(len(levels) > 0, list_contains(levels::DOUBLE[], x),
                                           x >= lower_edge AND (x < upper_edge OR upper_edge = 'inf'::DOUBLE))),
                    if(x IS NULL, -1, -2))
    FROM history_values JOIN scorecard_bins USING (feature)
    WHERE scorecard = 'history'
    GROUP BY split, customer_id, feature, x
), counts AS (
    SELECT scorecard, feature, bin_no,
           count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM located GROUP BY ALL
), terms AS (
    SELECT * EXCLUDE (a, b), (b - a) * ln(b / a) AS psi
    FROM (SELECT *, greatest(n_train, 0.5::DOUBLE) / sum(n_train) OVER bins AS a,
                 greatest(n_test, 0.5::DOUBLE) / sum(n_test) OVER bins AS b
          FROM counts WINDOW bins AS (PARTITION BY scorecard, feature))
)
SELECT *, dense_rank() OVER (PARTITION BY scorecard ORDER BY round(feature_psi, 9) DESC, feature)::INT AS drift_rank
FROM (SELECT *, sum(psi) OVER (PARTITION BY scorecard, feature) AS feature_psi FROM terms)
