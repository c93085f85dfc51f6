-- uses: checked_lines
SELECT customer_id, count(*)::INT AS n_members, if(count(*) = 3, sum(weight * prediction), NULL) AS prediction
FROM checked_lines
JOIN (VALUES ('large_leaf', 0, 0.4), ('shallow', 4, 0.4), ('logistic', 3, 0.2)) AS members(algorithm, fold, weight)
    USING (algorithm, fold)
WHERE status = 'accepted'
GROUP BY customer_id
