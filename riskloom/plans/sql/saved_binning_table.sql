-- uses: binned_cells
WITH counts AS (
    SELECT feature, bin_no, count(target) AS n_customers, count(*) FILTER (target = 1) AS n_events,
           count(*) FILTER (target = 0) AS n_non_events, saved_woe
    FROM (SELECT * FROM binned_cells JOIN train_labels USING (customer_id) WHERE split = 'train' AND r = 1)
    FULL JOIN (SELECT feature, bin_no, woe AS saved_woe FROM scorecard_bins WHERE scorecard = 'latest')
        USING (feature, bin_no)
    GROUP BY ALL
)
SELECT feature, bin_no, n_customers, n_events, n_non_events, n_events / nullif(n_customers, 0) AS event_rate,
       if(n_events * n_non_events > 0, ln(p / q), 0) AS woe,
       if(n_events * n_non_events > 0, (p - q) * ln(p / q), 0) AS iv, saved_woe
FROM (SELECT *, n_non_events / sum(n_non_events) OVER bins AS p, n_events / sum(n_events) OVER bins AS q
      FROM counts WINDOW bins AS (PARTITION BY feature))
