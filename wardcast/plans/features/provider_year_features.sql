WITH decoded AS (SELECT providerid AS entity, * FROM ${clean_claims}),
counts AS (
    SELECT providerid, claim_year, {
        no_claims: count(*),
        no_members: count(DISTINCT memberid),
        no_vendors: count(DISTINCT vendor),
        no_pcps: count(DISTINCT pcp),
        no_placesvcs: count(DISTINCT placesvc),
        no_specialities: count(DISTINCT specialty),
        no_primaryconditiongroups: count(DISTINCT primaryconditiongroup),
        no_proceduregroups: count(DISTINCT proceduregroup)
    } AS claim_counts
    FROM decoded
    GROUP BY providerid, claim_year
)
SELECT c.*, s.* EXCLUDE (entity, claim_year)
FROM counts c
JOIN ${entity_year_statistics} s
    ON c.providerid IS NOT DISTINCT FROM s.entity AND c.claim_year IS NOT DISTINCT FROM s.claim_year
