WITH bound AS (
    SELECT *, fields[list_position(names, 'memberid')] AS id,
           coalesce(fields[list_position(names, 'suplos')], '0') AS flag
    FROM ${delivered_lines}
)
SELECT file_name, line_no,
    CASE
        WHEN names IS NULL THEN 'no_header'
        WHEN text = '' THEN 'empty_line'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN TRY_CAST(regexp_extract(id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) IS NULL
            THEN 'bad_memberid'
        WHEN TRY_CAST(regexp_extract(flag, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS SMALLINT) IS NULL
            THEN 'bad_suplos'
    END AS reason,
    line_text
FROM bound
WHERE reason IS NOT NULL
