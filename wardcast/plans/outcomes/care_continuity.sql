WITH visits AS (
    SELECT memberid, claim_year,
           count(*) OVER (PARTITION BY memberid, claim_year, providerid) AS with_same_provider,
           providerid
    FROM claims
    WHERE memberid IS NOT NULL AND providerid IS NOT NULL AND claim_year IN ('Y1', 'Y2', 'Y3')
)
SELECT memberid, claim_year,
       count(*) AS claim_count,
       count(DISTINCT providerid) AS provider_count,
       max(with_same_provider) / count(*) AS usual_provider_share,
       avg(with_same_provider - 1) / nullif(count(*) - 1, 0) AS continuity_index
FROM visits
GROUP BY memberid, claim_year
