WITH judged AS (
    SELECT claims.*, concat_ws(',',
        if(memberid IN (SELECT memberid FROM members), NULL, 'memberid'),
        if(claim_year IN ('Y1', 'Y2', 'Y3'), NULL, 'claim_year'),
        if(NOT list_contains(specialties, specialty), 'specialty', NULL),
        if(NOT list_contains(places, placesvc), 'placesvc', NULL),
        if(
            paydelay IS NULL OR paydelay = '162+'
            OR TRY_CAST(regexp_extract(paydelay, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
                BETWEEN 0 AND 162,
            NULL,
            'paydelay'
        ),
        if(NOT list_contains(stay_labels, lengthofstay), 'lengthofstay', NULL),
        if(NOT list_contains(month_labels, dsfs), 'dsfs', NULL),
        if(NOT list_contains(conditions, primaryconditiongroup), 'primaryconditiongroup', NULL),
        if(NOT list_contains(comorbidity_labels, charlsonindex), 'charlsonindex', NULL),
        if(NOT list_contains(procedures, proceduregroup), 'proceduregroup', NULL),
        if(
            suplos IS NULL
            OR TRY_CAST(regexp_extract(suplos, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
                IN (0, 1),
            NULL,
            'suplos'
        )
    ) AS faults
    FROM claims, ${label_lists}
)
SELECT * FROM judged WHERE faults <> ''
