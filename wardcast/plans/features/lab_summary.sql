SELECT memberid, claim_year,
       max(count_value) AS labcount_max, min(count_value) AS labcount_min,
       avg(count_value) AS labcount_ave, count(*) AS labcount_months
FROM ${decoded_lab_counts}
GROUP BY ALL
