-- uses: scores
WITH customers AS (
    SELECT customer_id, target, 20 - 19 * target AS w, list(prediction ORDER BY algorithm) AS by_name,
           unnest([[k // 11, k % 11] FOR k IN range(121) IF k // 11 + k % 11 <= 10]) AS weights
    FROM scores WHERE algorithm IN ('large_leaf', 'logistic', 'shallow')
    GROUP BY customer_id, target HAVING count(*) = 3
), blends AS (
    SELECT *, weights[1]::INT AS w_large_leaf, weights[2]::INT AS w_shallow,
           10 - w_large_leaf - w_shallow AS w_logistic,
           round((w_large_leaf * by_name[1] + w_shallow * by_name[3] + w_logistic * by_name[2]) / 10, 9) AS blend
    FROM customers
), ranked AS (
    SELECT *, sum(w) OVER running AS cw, sum(target) OVER running AS cp,
           sum(w) OVER whole AS total, sum(target) OVER whole AS p, sum(1 - target) OVER whole AS n
    FROM blends
    WINDOW whole AS (PARTITION BY weights), running AS (whole ORDER BY blend DESC, customer_id)
), measured AS (
    SELECT w_large_leaf, w_shallow, w_logistic, count(*) AS n_customers,
           if(p * n > 0, sum(if(cw <= total // 25, target, 0)) / p
                         + (sum(w * cp) / p - sum(w * cw) / total) / (10 * n * (total - 19) / total), NULL) / 2
               AS metric
    FROM ranked GROUP BY w_large_leaf, w_shallow, w_logistic, p, n, total
)
SELECT *, row_number() OVER (ORDER BY round(metric, 12) DESC, w_large_leaf, w_shallow) = 1 AS is_best FROM measured
