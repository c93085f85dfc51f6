-- uses: scores
WITH points AS (
    SELECT DISTINCT algorithm, fold, prediction AS threshold,
           (sum(target) OVER running)::BIGINT AS true_positives,
           (sum(1 - target) OVER running)::BIGINT AS false_positives,
           true_positives / nullif(sum(target) OVER whole, 0) AS tpr,
           false_positives / nullif(sum(1 - target) OVER whole, 0) AS fpr
    FROM scores
    WINDOW whole AS (PARTITION BY algorithm, fold), running AS (whole ORDER BY prediction DESC)
)
SELECT * EXCLUDE (trapezoid), sum(trapezoid) OVER (PARTITION BY algorithm, fold) AS auc
FROM (SELECT *, (fpr - lag(fpr, 1, 0) OVER curve) * (tpr + lag(tpr, 1, 0) OVER curve) / 2 AS trapezoid
      FROM points WINDOW curve AS (PARTITION BY algorithm, fold ORDER BY threshold DESC))
