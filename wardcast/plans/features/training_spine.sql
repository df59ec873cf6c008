SELECT
    memberid AS memberid_mm,
    year_mm,
    TRY_CAST(regexp_extract(claimstruncated, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS SMALLINT)
        AS claimstruncated,
    TRY_CAST(regexp_extract(daysinhospital, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS SMALLINT)
        AS daysinhospital,
    1 AS trainset
FROM (SELECT *, 'Y1' AS year_mm FROM hospital_days_y2 UNION ALL SELECT *, 'Y2' FROM hospital_days_y3)
