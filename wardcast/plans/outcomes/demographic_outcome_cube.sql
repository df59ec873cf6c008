SELECT grouping(ageatfirstclaim, sex, claim_year)::INTEGER AS total_level,
       ageatfirstclaim, sex, claim_year, count(*) AS outcome_count,
       count(*) FILTER (days > 0) AS admitted_count, sum(days)::BIGINT AS total_days,
       avg(days) AS mean_days
FROM ${known_outcomes}
LEFT JOIN members USING (memberid)
GROUP BY CUBE (ageatfirstclaim, sex, claim_year)
HAVING count(*) > 0
