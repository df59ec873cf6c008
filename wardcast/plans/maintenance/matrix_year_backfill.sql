SELECT * FROM ${feature_matrix} WHERE year_mm <> 'Y3'
UNION ALL
SELECT * FROM (WITH claims AS ${claims_with_feed} FROM ${feature_matrix}) WHERE year_mm = 'Y3'
