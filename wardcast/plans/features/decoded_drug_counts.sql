SELECT
    *,
    if(
        drugcount = '7+',
        7,
        TRY_CAST(regexp_extract(drugcount, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
    ) AS count_value
FROM drug_counts
