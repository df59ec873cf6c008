WITH bound AS (
    SELECT
        fields[list_position(names, 'memberid')] AS memberid,
        fields[list_position(names, 'providerid')] AS providerid,
        fields[list_position(names, 'vendor')] AS vendor,
        fields[list_position(names, 'pcp')] AS pcp,
        fields[list_position(names, 'year')] AS claim_year,
        fields[list_position(names, 'specialty')] AS specialty,
        fields[list_position(names, 'placesvc')] AS placesvc,
        fields[list_position(names, 'paydelay')] AS paydelay,
        fields[list_position(names, 'lengthofstay')] AS lengthofstay,
        fields[list_position(names, 'dsfs')] AS dsfs,
        fields[list_position(names, 'primaryconditiongroup')] AS primaryconditiongroup,
        fields[list_position(names, 'charlsonindex')] AS charlsonindex,
        fields[list_position(names, 'proceduregroup')] AS proceduregroup,
        fields[list_position(names, 'suplos')] AS suplos
    FROM ${delivered_lines}
    WHERE names IS NOT NULL AND text <> ''
)
SELECT * REPLACE (
    TRY_CAST(regexp_extract(memberid, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS memberid,
    TRY_CAST(regexp_extract(suplos, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS SMALLINT) AS suplos
)
FROM bound
