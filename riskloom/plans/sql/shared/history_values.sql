-- uses: histories
-- One row per customer and history feature, under the feature's full name.
SELECT split, customer_id, feature || suffix[2:] AS feature, x,
       is_code AND suffix IN ('x_first', 'x_last') AS is_code
FROM (SELECT split, customer_id, feature, is_code, COLUMNS('^x_')::DOUBLE FROM histories)
UNPIVOT INCLUDE NULLS (x FOR suffix IN (COLUMNS('^x_'))) AS long
WHERE if(long.is_code, regexp_full_match(suffix, 'x_(first|last|nunique|lag\d+)'), suffix <> 'x_nunique')
UNION ALL
SELECT DISTINCT split, customer_id, 's_2_count', s_2_count, false FROM histories
