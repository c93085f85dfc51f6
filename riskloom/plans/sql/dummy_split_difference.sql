-- uses: delivered_cells
WITH counts AS (
    SELECT feature, x::INT AS code, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'test') AS test_rows
    FROM delivered_cells WHERE is_code AND x IS NOT NULL GROUP BY feature, x
)
SELECT *, in_train <> in_test AS mismatch
FROM (SELECT *, train_rows > 0 AND code > min(code) FILTER (train_rows > 0) OVER codes AS in_train,
             test_rows > 0 AND code > min(code) FILTER (test_rows > 0) OVER codes AS in_test,
             code > min(code) OVER codes AS in_joint
      FROM counts WINDOW codes AS (PARTITION BY feature))
