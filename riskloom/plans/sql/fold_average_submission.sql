-- uses: checked_lines
SELECT algorithm, customer_id, count(*)::INT AS n_folds, avg(prediction) AS prediction,
       min(prediction) AS lowest, max(prediction) AS highest
FROM checked_lines WHERE status = 'accepted'
GROUP BY algorithm, customer_id
