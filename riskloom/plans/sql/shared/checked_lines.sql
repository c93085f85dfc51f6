-- Every raw prediction line with its status.
WITH matched AS (
    SELECT line_id, algorithm, fold, if(suffix(line_text, chr(13)), line_text[:-2], line_text) AS text,
           regexp_full_match(text, '([0-9a-f]{64}|"[0-9a-f]{64}"),'
                                || '(\d+(\.\d+)?([eE][+-]?\d+)?|"\d+(\.\d+)?([eE][+-]?\d+)?")') AS well_formed,
           string_split(replace(text, '"', ''), ',') AS fields,
           coalesce(well_formed AND TRY_CAST(fields[2] AS DOUBLE) <= 1, false) AS valid
    FROM submission_lines
)
SELECT line_id, algorithm, fold,
       CASE WHEN text = 'customer_ID,prediction' THEN 'header'
            WHEN NOT valid THEN 'rejected'
            WHEN line_id = max(line_id) OVER (PARTITION BY algorithm, fold, valid, fields[1]) THEN 'accepted'
            ELSE 'superseded' END AS status,
       if(valid, fields[1], NULL) AS customer_id,
       if(valid, TRY_CAST(fields[2] AS DOUBLE), NULL) AS prediction
FROM matched
