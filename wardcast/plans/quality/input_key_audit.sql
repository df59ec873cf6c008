WITH distinct_rows (table_name, memberid, copies) AS (
    SELECT 'claims', memberid, count(*) FROM claims t GROUP BY t, 2
    UNION ALL SELECT 'members', memberid, count(*) FROM members t GROUP BY t, 2
    UNION ALL SELECT 'drug_counts', memberid, count(*) FROM drug_counts t GROUP BY t, 2
    UNION ALL SELECT 'lab_counts', memberid, count(*) FROM lab_counts t GROUP BY t, 2
    UNION ALL SELECT 'hospital_days_y2', memberid, count(*) FROM hospital_days_y2 t GROUP BY t, 2
    UNION ALL SELECT 'hospital_days_y3', memberid, count(*) FROM hospital_days_y3 t GROUP BY t, 2
    UNION ALL SELECT 'target_members', memberid, count(*) FROM target_members t GROUP BY t, 2
),
per_id AS (
    SELECT table_name, memberid, sum(copies)::BIGINT AS n, sum(copies - 1)::BIGINT AS surplus,
           memberid NOT IN (SELECT memberid FROM members WHERE memberid IS NOT NULL) AS unknown
    FROM distinct_rows
    GROUP BY table_name, memberid
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (memberid IS NULL), 0)::BIGINT AS null_id_rows,
       count(memberid) AS distinct_ids,
       count(memberid) FILTER (n > 1) AS repeated_ids,
       coalesce(max(n) FILTER (memberid IS NOT NULL), 0) AS max_rows_per_id,
       coalesce(sum(surplus), 0)::BIGINT AS surplus_rows,
       coalesce(sum(n) FILTER (unknown AND memberid IS NOT NULL), 0)::BIGINT AS unknown_member_rows
FROM unnest([
    'claims', 'members', 'drug_counts', 'lab_counts', 'hospital_days_y2', 'hospital_days_y3',
    'target_members'
]) AS inputs (table_name)
LEFT JOIN per_id USING (table_name)
GROUP BY table_name
