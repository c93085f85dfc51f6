-- uses: cells
-- Each value of each distinct statement with its bin in the saved latest-statement scorecard.
SELECT cells.*, coalesce(bin_no, if(x IS NULL, -1, -2)) AS bin_no, coalesce(woe, 0) AS woe
FROM cells
LEFT JOIN (SELECT feature, x, bin_no, woe
           FROM (SELECT DISTINCT feature, x FROM cells) JOIN scorecard_bins USING (feature)
           WHERE scorecard = 'latest'
             AND if(len(levels) > 0, list_contains(levels::DOUBLE[], x), x >= lower_edge AND x < upper_edge))
    USING (feature, x)
WHERE feature IN (SELECT feature FROM scorecard_bins WHERE scorecard = 'latest')
