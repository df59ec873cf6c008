WITH spine AS (
    SELECT *, CASE year_mm WHEN 'Y2' THEN 'Y1' WHEN 'Y3' THEN 'Y2' END AS year_before
    FROM ${label_spine}
),
features AS ${claim_features}
SELECT memberid_mm, year_mm, daysinhospital,
       c.claim_counts.no_claims AS no_claims,
       p.claim_counts.no_claims AS prev_no_claims,
       c.claim_counts.no_claims - p.claim_counts.no_claims AS claims_change,
       p.charlsonindexi_stats.charlsonindexi_max AS prev_charlsonindexi_max,
       p.los_stats.los_tot_known AS prev_los_tot_known,
       drugcount_months AS prev_drugcount_months,
       labcount_months AS prev_labcount_months,
       (
           SELECT max(earlier.daysinhospital) FROM spine earlier
           WHERE earlier.memberid_mm = s.memberid_mm AND earlier.year_mm = s.year_before
       ) AS known_days
FROM spine s
LEFT JOIN features c ON c.memberid = memberid_mm AND c.claim_year = year_mm
LEFT JOIN features p ON p.memberid = memberid_mm AND p.claim_year = year_before
LEFT JOIN ${drug_summary} d ON d.memberid = memberid_mm AND d.claim_year = year_before
LEFT JOIN ${lab_summary} l ON l.memberid = memberid_mm AND l.claim_year = year_before
