-- uses: score_metrics
SELECT algorithm, fold, n_defaults + n_paid AS n_customers, n_defaults, capture_rate, normalized_gini, metric,
       avg(metric) OVER (PARTITION BY algorithm) AS mean_metric
FROM score_metrics WHERE fold IS NOT NULL
