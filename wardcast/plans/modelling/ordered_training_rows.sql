SELECT row_number() OVER (
           ORDER BY year_mm, memberid_mm NULLS LAST, claimstruncated NULLS LAST,
                    daysinhospital NULLS LAST
       ) AS row_position,
       memberid_mm, year_mm, claimstruncated, daysinhospital
FROM ${training_spine}
LEFT JOIN members ON memberid = memberid_mm
