-- uses: cells
WITH indicators AS (
    SELECT feature, x, feature || '_' || x::INT AS indicator
    FROM (SELECT DISTINCT feature, x FROM cells WHERE is_code AND x IS NOT NULL)
    QUALIFY x > min(x) OVER (PARTITION BY feature)
)
SELECT split, statement_id, customer_id, coalesce(string_agg(indicator, ',' ORDER BY indicator), '') AS ones,
       (SELECT count(*)::INT FROM indicators) AS n_indicators
FROM cells LEFT JOIN indicators USING (feature, x)
WHERE is_code
GROUP BY split, statement_id, customer_id
