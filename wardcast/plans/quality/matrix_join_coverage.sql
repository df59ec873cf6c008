WITH years AS (SELECT unnest(['Y1', 'Y2', 'Y3']) AS year_mm),
blocks AS (SELECT unnest(['members', 'claims', 'drug_counts', 'lab_counts']) AS block),
listed AS (
    SELECT DISTINCT block, year_mm, memberid_mm AS memberid
    FROM ${label_spine}, blocks
    WHERE memberid_mm IS NOT NULL
),
block_rows (block, year_mm, memberid) AS (
    SELECT 'members', year_mm, memberid FROM members, years
    UNION ALL SELECT 'claims', claim_year, memberid FROM claims
    UNION ALL SELECT 'drug_counts', claim_year, memberid FROM drug_counts
    UNION ALL SELECT 'lab_counts', claim_year, memberid FROM lab_counts
),
paired AS (
    SELECT block, year_mm, l.memberid AS listed_id, r.memberid AS row_id, l.block IS NULL AS dropped
    FROM listed l
    FULL JOIN block_rows r USING (block, year_mm, memberid)
)
SELECT block, year_mm,
       count(DISTINCT listed_id) AS listed_members,
       count(DISTINCT listed_id) FILTER (row_id IS NOT NULL) AS matched_members,
       count(DISTINCT listed_id) FILTER (row_id IS NULL) AS missing_members,
       count(DISTINCT row_id) FILTER (dropped) AS dropped_members,
       count(*) FILTER (dropped) AS dropped_rows
FROM (FROM blocks, years)
LEFT JOIN paired USING (block, year_mm)
GROUP BY ALL
