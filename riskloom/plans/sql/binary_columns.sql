-- uses: delivered_cells
SELECT feature, min(x) AS low_value, max(x) AS high_value, arg_min(n, x) AS n_low, arg_max(n, x) AS n_high,
       min(x) = 0 AND max(x) = 1 AS is_zero_one
FROM (SELECT feature, x, count(*) AS n FROM delivered_cells WHERE split = 'train' AND x IS NOT NULL GROUP BY ALL)
GROUP BY feature
HAVING count(*) = 2
