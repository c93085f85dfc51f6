-- uses: score_metrics, checked_lines
WITH picks AS (
    SELECT algorithm, fold, if(algorithm = 'logistic', 0.2, 0.4) AS weight
    FROM score_metrics WHERE fold IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY algorithm ORDER BY round(metric, 12) DESC NULLS LAST, fold) = 1
)
SELECT customer_id,
       (SELECT fold FROM picks WHERE algorithm = 'large_leaf') AS large_leaf_fold,
       (SELECT fold FROM picks WHERE algorithm = 'shallow') AS shallow_fold,
       (SELECT fold FROM picks WHERE algorithm = 'logistic') AS logistic_fold,
       if(count(*) = 3, sum(weight * prediction), NULL) AS prediction
FROM checked_lines JOIN picks USING (algorithm, fold)
WHERE status = 'accepted'
GROUP BY customer_id
