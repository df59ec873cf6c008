SELECT ageatfirstclaim, claim_year, count(*) AS claim_count,
       count(DISTINCT c.memberid) AS member_count, avg(paydelayi) AS paydelay_ave
FROM ${clean_claims} c
LEFT JOIN members m ON m.memberid = c.memberid
GROUP BY ALL
