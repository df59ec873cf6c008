-- The statistics and slot counts of the relation `decoded`, per `entity` and year.
WITH grouped AS (
    SELECT
        entity,
        claim_year,
        {
            paydelay_max: max(paydelayi),
            paydelay_min: min(paydelayi),
            paydelay_ave: avg(paydelayi),
            paydelay_stdev: if(count(*) = 1, 0, stddev_samp(paydelayi))
        } AS paydelay_stats,
        {
            los_max: max(lengthofstayi),
            los_min: min(lengthofstayi),
            los_ave: avg(lengthofstayi),
            los_stdev: if(count(*) = 1, 0, stddev_samp(lengthofstayi)),
            los_tot_unknown: count(*) FILTER (lengthofstay IS NULL AND suplos = 0),
            los_tot_supressed: count(*) FILTER (lengthofstay IS NULL AND suplos = 1),
            los_tot_known: count(lengthofstay)
        } AS los_stats,
        {
            dsfs_max: max(dsfsi),
            dsfs_min: min(dsfsi),
            dsfs_range: max(dsfsi) - min(dsfsi),
            dsfs_ave: avg(dsfsi),
            dsfs_stdev: if(count(*) = 1, 0, stddev_samp(dsfsi))
        } AS dsfs_stats,
        {
            charlsonindexi_max: max(charlsonindexi),
            charlsonindexi_min: min(charlsonindexi),
            charlsonindexi_ave: avg(charlsonindexi),
            charlsonindexi_range: max(charlsonindexi) - min(charlsonindexi),
            charlsonindexi_stdev: if(count(*) = 1, 0, stddev_samp(charlsonindexi))
        } AS charlsonindexi_stats,
        list(list_position(conditions, primaryconditiongroup)) AS pcg,
        list(list_position(specialties, specialty)) AS sp,
        list(list_position(procedures, proceduregroup)) AS pg,
        list(list_position(places, placesvc)) AS ps
    FROM decoded, ${label_lists}
    GROUP BY entity, claim_year
)
SELECT * REPLACE (
    [len([s FOR s IN pcg IF s = slot]) FOR slot IN generate_series(1, 46)] AS pcg,
    [len([s FOR s IN sp IF s = slot]) FOR slot IN generate_series(1, 13)] AS sp,
    [len([s FOR s IN pg IF s = slot]) FOR slot IN generate_series(1, 18)] AS pg,
    [len([s FOR s IN ps IF s = slot]) FOR slot IN generate_series(1, 9)] AS ps
)
FROM grouped
