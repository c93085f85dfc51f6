-- uses: history_values
WITH labelled AS (
    SELECT feature, is_code, round(x, 9) AS x, target
    FROM history_values JOIN train_labels USING (customer_id) WHERE split = 'train'
), edges AS (
    SELECT feature, list_distinct([sorted[k * len(sorted) // 20 + 1] FOR k IN range(1, 20)]) AS cuts
    FROM (SELECT feature, list(x ORDER BY x) FILTER (isfinite(x)) AS sorted FROM labelled GROUP BY feature)
), shares AS (
    SELECT feature, sum(1 - target) / sum(sum(1 - target)) OVER bins AS p,
           sum(target) / sum(sum(target)) OVER bins AS q,
           min(target) < max(target) AS has_both_classes
    FROM (SELECT feature, target, if(is_code OR x IS NULL, x, len([cut FOR cut IN cuts IF cut <= x])) AS bin
          FROM labelled JOIN edges USING (feature))
    GROUP BY feature, bin
    WINDOW bins AS (PARTITION BY feature)
)
SELECT *, information_value >= 0.02 AS selected,
       (row_number() OVER (ORDER BY round(information_value, 9) DESC, feature))::INT AS iv_rank
FROM (SELECT feature, sum(if(has_both_classes, (p - q) * ln(p / q), 0)) AS information_value
      FROM shares GROUP BY feature)
