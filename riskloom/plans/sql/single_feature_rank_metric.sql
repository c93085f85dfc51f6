-- uses: histories
WITH means AS (
    SELECT feature, customer_id, unnest(['high', 'low']) AS direction, unnest([1, -1]) * round(x_mean, 9) AS score
    FROM histories WHERE split = 'train' AND NOT is_code
), ranked AS (
    SELECT feature, direction, target, w, sum(w) OVER running AS cw, sum(target) OVER running AS cp,
           sum(w) OVER whole AS total, sum(target) OVER whole AS p, sum(1 - target) OVER whole AS n
    FROM means JOIN (SELECT *, 20 - 19 * target AS w FROM train_labels) USING (customer_id)
    WHERE score IS NOT NULL
    WINDOW whole AS (PARTITION BY feature, direction), running AS (whole ORDER BY score DESC, customer_id)
), measured AS (
    SELECT feature, direction, count(*) AS n_ranked,
           if(p * n > 0, sum(if(cw <= total // 25, target, 0)) / p, NULL) AS capture_rate,
           if(p * n > 0, (sum(w * cp) / p - sum(w * cw) / total) / (10 * n * (total - 19) / total), NULL)
               AS normalized_gini
    FROM ranked GROUP BY feature, direction, p, n, total
)
SELECT feature, direction, coalesce(n_ranked, 0) AS n_customers, capture_rate, normalized_gini,
       (capture_rate + normalized_gini) / 2 AS metric
FROM (SELECT DISTINCT feature, direction FROM means) LEFT JOIN measured USING (feature, direction)
