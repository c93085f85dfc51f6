-- uses: history_values
-- The indicators of the first and last codes.
SELECT feature, x AS code, feature || '_' || x::INT AS indicator
FROM (SELECT DISTINCT feature, x FROM history_values WHERE is_code AND x IS NOT NULL)
QUALIFY x > min(x) OVER (PARTITION BY feature)
