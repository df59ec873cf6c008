WITH RECURSIVE billing AS (
    SELECT DISTINCT providerid, vendor FROM claims WHERE providerid IS NOT NULL
),
reachable (providerid, other) AS (
    SELECT providerid, providerid FROM billing
    UNION
    SELECT r.providerid, there.providerid
    FROM reachable r
    JOIN billing here ON here.providerid = r.other
    JOIN billing there ON there.vendor = here.vendor
),
grouped AS (SELECT providerid, min(other) AS group_id FROM reachable GROUP BY providerid),
totals AS (
    SELECT group_id, count(DISTINCT providerid) AS group_providers,
           count(DISTINCT vendor) AS group_vendors, count(*) AS group_claims
    FROM claims JOIN grouped USING (providerid)
    GROUP BY group_id
)
SELECT providerid, totals.* FROM grouped JOIN totals USING (group_id)
