-- uses: delivered_cells
WITH counts AS (
    SELECT split, feature, count(*) - count(x) AS n_missing, 100 * n_missing / count(*) AS missing_percent
    FROM delivered_cells
    WHERE split = 'test' OR customer_id IN (SELECT customer_id FROM train_labels)
    GROUP BY split, feature
)
SELECT own.*, own.n_missing > 0 AS has_missing,
       (row_number() OVER (PARTITION BY own.split ORDER BY own.n_missing DESC, own.feature))::INT AS missing_rank,
       own.missing_percent - other.missing_percent AS gap_percent
FROM counts AS own JOIN counts AS other ON own.feature = other.feature AND own.split <> other.split
