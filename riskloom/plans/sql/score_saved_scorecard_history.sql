-- uses: history_woe
SELECT fold, customer_id, 1 / (1 + exp(-(coefficient + total))) AS prediction
FROM (SELECT scorecard, fold, customer_id, sum(coefficient * woe) AS total
      FROM history_woe JOIN scorecard_weights USING (feature)
      WHERE split = 'test' AND scorecard = 'history'
      GROUP BY ALL)
JOIN scorecard_weights USING (scorecard, fold)
WHERE feature = 'intercept'
