-- uses: cells
SELECT split, feature, count(*) FILTER (gaps = 0) AS n_never, count(*) FILTER (gaps = n) AS n_always,
       count(*) FILTER (n > 1 AND gaps = 1 AND opens_missing) AS n_first_only,
       count(*) - n_never - n_always - n_first_only AS n_scattered
FROM (SELECT split, feature, n, count(*) - count(x) AS gaps, bool_or(r = n AND x IS NULL) AS opens_missing
      FROM cells GROUP BY split, feature, customer_id, n)
GROUP BY split, feature
