SELECT count(*) AS matrix_rows, count(*) FILTER (trainset = 1) AS training_rows
FROM ${label_spine}
LEFT JOIN members ON memberid = memberid_mm
