-- uses: history_values
-- The saved weight of evidence of each binned history feature.
SELECT split, customer_id, feature,
       coalesce(max(woe) FILTER (if(len(levels) > 0, list_contains(levels::DOUBLE[], x),
                                    x >= lower_edge AND (x < upper_edge OR upper_edge = 'inf'::DOUBLE))), 0) AS woe
FROM history_values JOIN scorecard_bins USING (feature)
WHERE scorecard = 'history'
GROUP BY split, customer_id, feature
