-- uses: scores
-- The rank metric of each algorithm per fold, and with all folds together where fold is null.
WITH ranked AS (
    SELECT algorithm, fold, target, w, sum(w) OVER running AS cw, sum(target) OVER running AS cp,
           sum(w) OVER whole AS total, sum(target) OVER whole AS p, sum(1 - target) OVER whole AS n
    FROM (SELECT * REPLACE (unnest([fold, NULL]) AS fold), 20 - 19 * target AS w FROM scores)
    WINDOW whole AS (PARTITION BY algorithm, fold), running AS (whole ORDER BY prediction DESC, customer_id)
)
SELECT algorithm, fold, p::BIGINT AS n_defaults, n::BIGINT AS n_paid,
       if(p * n > 0, sum(if(cw <= total // 25, target, 0)) / p, NULL) AS capture_rate,
       if(p * n > 0, sum(w * cp) / p - sum(w * cw) / total, NULL) AS weighted_gini,
       weighted_gini / (10 * n * (total - 19) / total) AS normalized_gini,
       (capture_rate + normalized_gini) / 2 AS metric
FROM ranked
GROUP BY algorithm, fold, p, n, total
