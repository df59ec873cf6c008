SELECT
    *,
    if(
        labcount = '10+',
        10,
        TRY_CAST(regexp_extract(labcount, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
    ) AS count_value
FROM lab_counts
