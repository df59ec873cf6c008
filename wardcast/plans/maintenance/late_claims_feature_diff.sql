WITH flat AS (
    SELECT memberid, claim_year, build, claim_counts.*, paydelay_stats.*, los_stats.*, dsfs_stats.*,
           charlsonindexi_stats.*, pcg || sp || pg || ps AS slots
    FROM (
        SELECT *, 'old' AS build FROM ${claim_features}
        UNION ALL SELECT *, 'new' FROM ${claim_features_refresh}
    )
),
listed AS (
    SELECT memberid, claim_year, build,
           list_value(*COLUMNS('^(no_|paydelay|los|dsfs|charlson)'))::DOUBLE[] || slots::DOUBLE[]
               AS features
    FROM flat
),
cells AS (
    SELECT memberid, claim_year, build, unnest(names[15:129]) AS feature, unnest(features) AS value
    FROM listed, ${feature_names}
)
SELECT memberid, claim_year, feature, max(value) FILTER (build = 'old') AS old_value,
       max(value) FILTER (build = 'new') AS new_value
FROM cells
GROUP BY ALL
HAVING (old_value IS NULL) <> (new_value IS NULL) OR abs(old_value - new_value) > 0.000001
