-- Each matrix row with its 139 features as one list, nulls unfilled.
WITH flat AS (
    SELECT memberid_mm, year_mm, daysinhospital, trainset, claimstruncated, age_sex.*,
           claim_counts.*, paydelay_stats.*, los_stats.*, dsfs_stats.*, charlsonindexi_stats.*,
           pcg || sp || pg || ps AS slots, drug_stats.*, lab_stats.*, missing_flags.*
    FROM ${feature_matrix}
),
parts AS (
    SELECT *,
           list_value(*COLUMNS('^(claimstruncated|age|sex|no_|paydelay|los|dsfs|charlson)')) AS head,
           list_value(*COLUMNS('^(drug|lab)')) AS tail
    FROM flat
)
SELECT memberid_mm, year_mm, daysinhospital, trainset, head || slots::DOUBLE[] || tail AS features
FROM parts
