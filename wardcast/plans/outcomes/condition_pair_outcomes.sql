WITH outcomes AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ${known_outcomes}),
diagnosed AS (
    SELECT DISTINCT id, days, primaryconditiongroup AS code
    FROM outcomes JOIN claims USING (memberid, claim_year), ${label_lists}
    WHERE list_contains(conditions, primaryconditiongroup)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS with_code FROM diagnosed)
SELECT a.code AS condition_a, b.code AS condition_b, count(*) AS outcome_count,
       count(*) FILTER (a.days > 0) AS admitted_count, avg(a.days) AS mean_days,
       count(*) * (SELECT count(DISTINCT id) FROM diagnosed) / (a.with_code * b.with_code)
           AS cooccurrence_lift
FROM counted a
JOIN counted b ON a.id = b.id AND a.code < b.code
GROUP BY a.code, b.code, a.with_code, b.with_code
