WITH member_years AS (
    SELECT claim_year, memberid, count(*) AS claim_count,
           count(*) / sum(count(*)) OVER (PARTITION BY claim_year) AS claim_share,
           count(DISTINCT providerid) AS provider_count,
           coalesce(sum(lengthofstayi), 0)::BIGINT AS stay_days
    FROM ${clean_claims}
    WHERE claim_year IN ('Y1', 'Y2', 'Y3')
    GROUP BY claim_year, memberid
)
SELECT claim_year,
       row_number() OVER (PARTITION BY claim_year ORDER BY claim_count DESC, memberid)::INTEGER
           AS member_rank,
       * EXCLUDE (claim_year)
FROM member_years
WHERE memberid IS NOT NULL
QUALIFY member_rank <= 100
