WITH claim_block AS (
    SELECT memberid, claim_year, claim_counts.*, paydelay_stats.*, los_stats.*, dsfs_stats.*,
           charlsonindexi_stats.*, pcg, sp, pg, ps
    FROM ${claim_features}
)
SELECT
    s.*,
    struct_pack(*COLUMNS('^(age|sex)')) AS age_sex,
    struct_pack(*COLUMNS('^no_')) AS claim_counts,
    struct_pack(*COLUMNS('^paydelay_')) AS paydelay_stats,
    struct_pack(*COLUMNS('^los_')) AS los_stats,
    struct_pack(*COLUMNS('^dsfs_')) AS dsfs_stats,
    struct_pack(*COLUMNS('^charlsonindexi_')) AS charlsonindexi_stats,
    list_resize(coalesce(pcg, []), 46) AS pcg,
    list_resize(coalesce(sp, []), 13) AS sp,
    list_resize(coalesce(pg, []), 18) AS pg,
    list_resize(coalesce(ps, []), 9) AS ps,
    struct_pack(*COLUMNS('^drugcount_')) AS drug_stats,
    struct_pack(*COLUMNS('^labcount_')) AS lab_stats,
    {labnull: (labcount_max IS NULL)::INTEGER, drugnull: (drugcount_max IS NULL)::INTEGER}
        AS missing_flags
FROM ${label_spine} s
LEFT JOIN ${member_features} m ON m.memberid = memberid_mm
LEFT JOIN claim_block c ON c.memberid = memberid_mm AND c.claim_year = year_mm
LEFT JOIN ${drug_summary} d ON d.memberid = memberid_mm AND d.claim_year = year_mm
LEFT JOIN ${lab_summary} l ON l.memberid = memberid_mm AND l.claim_year = year_mm
