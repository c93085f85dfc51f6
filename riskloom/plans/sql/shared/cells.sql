-- uses: delivered_cells, statements
-- One row per distinct statement and feature.
SELECT * FROM (SELECT DISTINCT split, statement_id, feature, is_code, x FROM delivered_cells)
JOIN statements USING (split, statement_id)
