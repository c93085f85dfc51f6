-- uses: checked_lines
SELECT * FROM checked_lines
