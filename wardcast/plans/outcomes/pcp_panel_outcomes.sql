WITH named AS (
    SELECT memberid, claim_year, pcp, count(*) AS times,
           sum(count(*)) OVER (PARTITION BY memberid, claim_year) AS all_claims
    FROM claims
    GROUP BY memberid, claim_year, pcp
),
main AS (
    SELECT * FROM named
    WHERE pcp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY memberid, claim_year ORDER BY times DESC, pcp) = 1
)
SELECT pcp, claim_year, count(*) AS outcome_count, count(*) FILTER (days > 0) AS admitted_count,
       avg(days) AS mean_days, avg(all_claims) AS mean_claims
FROM ${known_outcomes}
JOIN main USING (memberid, claim_year)
GROUP BY ALL
