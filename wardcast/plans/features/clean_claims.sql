SELECT
    claims.* REPLACE (
        TRY_CAST(regexp_extract(suplos, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS SMALLINT) AS suplos
    ),
    if(
        paydelay = '162+',
        162,
        TRY_CAST(regexp_extract(paydelay, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
    ) AS paydelayi,
    list_position(month_labels, dsfs) AS dsfsi,
    2 * (list_position(comorbidity_labels, charlsonindex) - 1) AS charlsonindexi,
    [1, 2, 3, 4, 5, 6, 11, 21, 42, 180][list_position(stay_labels, lengthofstay)] AS lengthofstayi
FROM claims, ${label_lists}
