WITH outcomes AS ${known_outcomes},
diagnosed AS (
    SELECT primaryconditiongroup, days
    FROM outcomes
    JOIN (SELECT DISTINCT memberid, claim_year, primaryconditiongroup FROM claims)
        USING (memberid, claim_year)
)
SELECT primaryconditiongroup, description, count(days) AS outcome_count,
       count(*) FILTER (days > 0) AS admitted_count, avg(days) AS mean_days,
       avg(days) / nullif((SELECT avg(days) FROM outcomes), 0) AS lift
FROM condition_groups
LEFT JOIN diagnosed USING (primaryconditiongroup)
GROUP BY primaryconditiongroup, description
