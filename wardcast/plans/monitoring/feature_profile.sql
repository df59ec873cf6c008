SELECT feature, year_mm, count(value) AS value_count, count(*) - count(value) AS null_count,
       avg(value) AS mean_value, stddev_samp(value) AS stdev_value, min(value) AS min_value,
       max(value) AS max_value
FROM ${feature_values}
GROUP BY ALL
