SELECT memberid, claim_year,
       max(count_value) AS drugcount_max, min(count_value) AS drugcount_min,
       avg(count_value) AS drugcount_ave, count(*) AS drugcount_months
FROM ${decoded_drug_counts}
GROUP BY ALL
