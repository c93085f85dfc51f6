-- uses: labelled_latest
WITH features AS (
    SELECT feature, list(x ORDER BY x) FILTER (x IS NOT NULL) AS sorted, min(x) AS lowest
    FROM labelled_latest WHERE NOT is_code GROUP BY feature
), edges AS (
    SELECT feature, list_sort(list_distinct([nullif(sorted[k * len(sorted) // 20 + 1], lowest) FOR k IN range(1, 20)]))
        AS cuts
    FROM features
), counts AS (
    SELECT feature, cuts, if(x IS NULL, -1, len([cut FOR cut IN cuts IF cut <= x]))::INT AS bin_no,
           count(*) AS n_customers, sum(target)::BIGINT AS n_events, sum(1 - target)::BIGINT AS n_non_events
    FROM labelled_latest JOIN edges USING (feature) GROUP BY ALL
)
SELECT feature, bin_no, if(bin_no > 0, cuts[bin_no], NULL) AS lower_edge,
       if(bin_no >= 0, cuts[bin_no + 1], NULL) AS upper_edge, n_customers, n_events, n_non_events,
       n_events / n_customers AS event_rate, if(n_events * n_non_events > 0, ln(p / q), 0) AS woe,
       if(n_events * n_non_events > 0, (p - q) * ln(p / q), 0) AS iv
FROM (SELECT *, n_non_events / sum(n_non_events) OVER bins AS p, n_events / sum(n_events) OVER bins AS q
      FROM counts WINDOW bins AS (PARTITION BY feature))
