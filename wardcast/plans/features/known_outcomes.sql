SELECT memberid_mm AS memberid, year_mm AS claim_year, daysinhospital AS days
FROM ${training_spine}
WHERE daysinhospital >= 0
