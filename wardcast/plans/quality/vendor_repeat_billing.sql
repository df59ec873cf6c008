WITH numbered AS (
    SELECT vendor, claim_year, memberid, row_number() OVER (PARTITION BY claims) AS copy_no
    FROM claims
)
SELECT vendor, claim_year,
       count(*) AS claim_count,
       count(*) FILTER (WHERE copy_no > 1) AS repeat_count,
       count(DISTINCT memberid) FILTER (WHERE copy_no > 1) AS members_affected,
       avg(if(copy_no > 1, 1, 0)) AS repeat_share
FROM numbered
GROUP BY vendor, claim_year
