-- uses: delivered
-- One row per delivered row and feature; x is null when missing.
SELECT split, statement_id, customer_id, s_2, feature, nullif(x, 'NaN'::DOUBLE) + 0 AS x,
       feature IN ('b_30', 'b_38', 'd_63', 'd_64', 'd_66', 'd_68', 'd_114', 'd_116', 'd_117', 'd_120', 'd_126')
           AS is_code
FROM (SELECT split, statement_id, customer_id, s_2,
             COLUMNS(* EXCLUDE (split, statement_id, customer_id, s_2))::DOUBLE
      FROM delivered)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (split, statement_id, customer_id, s_2))))
