WITH cells (table_name, column_name, raw_value) AS (
    SELECT 'claims', name, value
    FROM (UNPIVOT claims ON COLUMNS(* EXCLUDE (memberid, providerid, vendor, pcp)))
    UNION ALL SELECT 'members', name, value FROM (UNPIVOT members ON ageatfirstclaim, sex)
    UNION ALL SELECT 'drug_counts', name, value FROM (UNPIVOT drug_counts ON claim_year, drugcount)
    UNION ALL SELECT 'lab_counts', name, value FROM (UNPIVOT lab_counts ON claim_year, labcount)
    UNION ALL SELECT 'hospital_days_y2', name, value
    FROM (UNPIVOT hospital_days_y2 ON claimstruncated, daysinhospital)
    UNION ALL SELECT 'hospital_days_y3', name, value
    FROM (UNPIVOT hospital_days_y3 ON claimstruncated, daysinhospital)
    UNION ALL SELECT 'target_members', name, value FROM (UNPIVOT target_members ON claimstruncated)
),
numbered AS (
    SELECT *, TRY_CAST(regexp_extract(raw_value, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER) AS n
    FROM cells
)
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM numbered, ${label_lists}
WHERE NOT CASE column_name
    WHEN 'claim_year' THEN raw_value IN ('Y1', 'Y2', 'Y3')
    WHEN 'specialty' THEN list_contains(specialties, raw_value)
    WHEN 'placesvc' THEN list_contains(places, raw_value)
    WHEN 'lengthofstay' THEN list_contains(stay_labels, raw_value)
    WHEN 'dsfs' THEN list_contains(month_labels, raw_value)
    WHEN 'primaryconditiongroup' THEN list_contains(conditions, raw_value)
    WHEN 'charlsonindex' THEN list_contains(comorbidity_labels, raw_value)
    WHEN 'proceduregroup' THEN list_contains(procedures, raw_value)
    WHEN 'ageatfirstclaim' THEN list_contains(age_labels, raw_value)
    WHEN 'sex' THEN raw_value IN ('M', 'F')
    WHEN 'paydelay' THEN n IS NOT NULL OR raw_value = '162+'
    WHEN 'drugcount' THEN n IS NOT NULL OR raw_value = '7+'
    WHEN 'labcount' THEN n IS NOT NULL OR raw_value = '10+'
    ELSE TRY_CAST(n AS SMALLINT) IS NOT NULL
END
GROUP BY ALL
