-- uses: binned_cells
-- Every test statement scored by every fold of the saved latest-statement scorecard.
SELECT fold, statement_id, customer_id, s_2, r, 1 / (1 + exp(-(coefficient + total))) AS prediction
FROM (SELECT scorecard, fold, statement_id, customer_id, s_2, r, sum(coefficient * woe) AS total
      FROM binned_cells JOIN scorecard_weights USING (feature)
      WHERE split = 'test' AND scorecard = 'latest'
      GROUP BY ALL)
JOIN scorecard_weights USING (scorecard, fold)
WHERE feature = 'intercept'
