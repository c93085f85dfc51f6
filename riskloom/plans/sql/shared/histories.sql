-- uses: cells
-- Every history feature, with one row per customer and source column.
WITH summaries AS (
    SELECT split, customer_id, feature, is_code, n,
           avg(amount) AS x_mean,
           CASE WHEN count(amount) > 1 AND min(x) = max(x) THEN 0 ELSE stddev_samp(amount) END AS x_std,
           max(amount) AS x_max,
           min(amount) AS x_min,
           arg_max(x, r) FILTER (x IS NOT NULL) AS x_first,
           arg_min(x, r) FILTER (x IS NOT NULL) AS x_last,
           median(amount) AS x_median,
           if(is_code, count(DISTINCT x), NULL) AS x_nunique,
           max(amount) FILTER (r = 1) - max(amount) FILTER (r = 2) AS change,
           max(x) FILTER (r = 2) AS x_lag1,
           max(x) FILTER (r = 3) AS x_lag2,
           max(x) FILTER (r = 4) AS x_lag3,
           max(x) FILTER (r = 7) AS x_lag6,
           max(x) FILTER (r = 12) AS x_lag11,
           avg(amount) FILTER (r <= 6 AND n >= 6) AS x_mean_last_6m,
           avg(amount) FILTER (r <= 3 AND n >= 3) AS x_mean_last_3m,
           avg(amount) FILTER (r BETWEEN 7 AND 12 AND n >= 12) AS x_mean_6m_before_last_6m,
           avg(amount) FILTER (r BETWEEN 4 AND 6 AND n >= 6) AS x_mean_3m_before_last_3m,
           avg(amount) FILTER (r >= 11 AND n = 13) AS opening_mean
    FROM (SELECT *, if(is_code, NULL, x) AS amount FROM cells)
    GROUP BY split, customer_id, feature, is_code, n
)
SELECT split, customer_id, feature, is_code, n AS s_2_count,
       x_mean, x_std, x_max, x_min, x_first, x_last, x_median, x_nunique,
       if(is_code, NULL, x_last - x_first) AS x_last_last_sub_first,
       CASE WHEN is_code THEN NULL
            WHEN x_first <> 0 THEN x_last / x_first
            WHEN x_last <> 0 THEN sign(x_last) * 'inf'::DOUBLE END AS x_last_last_div_first,
       coalesce(TRY_CAST(change AS FLOAT), sign(change) * 'inf'::FLOAT) AS x_diff1,
       x_lag1, x_lag2, x_lag3, x_lag6, x_lag11,
       x_mean_last_6m, x_mean_last_3m, x_mean_6m_before_last_6m, x_mean_3m_before_last_3m,
       (x_mean_last_6m - x_mean_6m_before_last_6m) / nullif(x_mean_6m_before_last_6m, 0) AS x_inc_12m_6m,
       (x_mean_last_3m - x_mean_3m_before_last_3m) / nullif(x_mean_3m_before_last_3m, 0) AS x_inc_6m_3m,
       (x_mean_last_3m - opening_mean) / nullif(opening_mean, 0) AS x_inc_last3m_first3m
FROM summaries
