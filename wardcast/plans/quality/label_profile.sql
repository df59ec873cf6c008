SELECT count(daysinhospital) AS value_count, avg(daysinhospital) AS days_mean,
       stddev_samp(daysinhospital) AS days_stdev, min(daysinhospital) AS days_min,
       max(daysinhospital) AS days_max
FROM ${training_spine}
LEFT JOIN members ON memberid = memberid_mm
