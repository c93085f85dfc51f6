-- Both statement tables as delivered.
SELECT 'train' AS split, * FROM train_statements
UNION ALL BY NAME
SELECT 'test' AS split, * FROM test_statements
