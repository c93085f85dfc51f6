-- uses: histories
WITH ratios AS (
    SELECT unnest(['zero', 'missing']) AS rule_name, split, feature, x_last_last_div_first AS ratio
    FROM histories WHERE NOT is_code
)
SELECT rule_name, split, feature, count(*) FILTER (ratio = 'inf'::DOUBLE) AS n_positive_inf,
       count(*) FILTER (ratio = '-inf'::DOUBLE) AS n_negative_inf, count(*) - count(cleaned) AS n_missing,
       avg(cleaned) AS mean_ratio
FROM (SELECT *, if(isinf(ratio), if(rule_name = 'zero', 0, NULL), ratio) AS cleaned FROM ratios)
GROUP BY rule_name, split, feature
