SELECT 'claims_' || claim_year AS folder, count(*) AS row_count,
       count(DISTINCT memberid) AS member_count
FROM claims
WHERE claim_year IN ('Y1', 'Y2', 'Y3')
GROUP BY ALL
