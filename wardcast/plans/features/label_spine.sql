SELECT * FROM ${training_spine}
UNION ALL
SELECT
    memberid,
    'Y3',
    TRY_CAST(regexp_extract(claimstruncated, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS SMALLINT),
    NULL,
    0
FROM target_members
