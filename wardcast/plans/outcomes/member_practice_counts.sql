SELECT memberid, claim_year,
       count(DISTINCT providerid) AS no_providers,
       count(DISTINCT group_id) AS no_practices
FROM claims
LEFT JOIN ${provider_billing_groups} USING (providerid)
GROUP BY memberid, claim_year
