-- uses: score_metrics
SELECT * EXCLUDE (fold) FROM score_metrics WHERE fold IS NULL
