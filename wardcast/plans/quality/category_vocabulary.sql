WITH cells AS (
    SELECT memberid,
           unnest(['primaryconditiongroup', 'specialty', 'proceduregroup', 'placesvc']) AS name,
           unnest([primaryconditiongroup, specialty, proceduregroup, placesvc]) AS category,
           unnest([
               list_position(conditions, primaryconditiongroup),
               list_position(specialties, specialty),
               list_position(procedures, proceduregroup),
               list_position(places, placesvc)
           ]) AS fixed_slot
    FROM claims, ${label_lists}
)
SELECT name AS column_name,
       row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, category NULLS LAST)::INTEGER
           AS frequency_rank,
       category, count(*) AS claim_count, count(DISTINCT memberid) AS member_count, fixed_slot
FROM cells
GROUP BY name, category, fixed_slot
