-- uses: history_values, history_indicators, permutation_means
SELECT algorithm, feature, mean_diff, coalesce(mean_diff < threshold, true) AS kept
FROM (SELECT feature, unnest(['shallow', 'large_leaf']) AS algorithm, unnest([0, -1e-6]) AS threshold
      FROM (SELECT feature FROM history_values WHERE NOT is_code UNION SELECT indicator FROM history_indicators))
LEFT JOIN permutation_means USING (algorithm, feature)
