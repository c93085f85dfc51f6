-- uses: history_values
SELECT split, feature, feature[:2] AS prefix, count(x) AS n_present
FROM history_values
WHERE NOT contains(feature, 'lag') AND NOT contains(feature, 'count')
GROUP BY split, feature
