-- uses: scores
SELECT algorithm, customer_id, row_number() OVER running AS risk_rank, target, weight,
       (sum(weight) OVER running)::BIGINT AS cum_weight, (sum(target) OVER running)::BIGINT AS cum_defaults,
       cum_weight / sum(weight) OVER whole AS weight_share,
       cum_defaults / nullif(sum(target) OVER whole, 0) AS default_share,
       cum_weight <= sum(weight) OVER whole // 25 AS in_top
FROM (SELECT *, 20 - 19 * target AS weight FROM scores)
WINDOW whole AS (PARTITION BY algorithm), running AS (whole ORDER BY prediction DESC, customer_id)
