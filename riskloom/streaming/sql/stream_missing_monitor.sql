-- uses: cells
SELECT date_trunc('month', s_2)::DATE AS month_start, feature, count(*) AS n_statements,
       count(*) - count(x) AS n_missing, n_missing / n_statements AS missing_share, train_share,
       missing_share - train_share AS share_gap
FROM cells
JOIN (SELECT feature, avg((x IS NULL)::INT) AS train_share FROM cells WHERE split = 'train' GROUP BY feature)
    USING (feature)
WHERE split = 'test'
GROUP BY month_start, feature, train_share
