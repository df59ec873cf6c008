SELECT feature, count(value) AS row_count,
       if(
           count(DISTINCT value) > 1 AND count(DISTINCT daysinhospital) > 1,
           corr(value, ln(1 + daysinhospital::DOUBLE)),
           NULL
       ) AS correlation
FROM (SELECT unnest(names) AS feature FROM ${feature_names})
LEFT JOIN (
    FROM ${feature_values} WHERE trainset = 1 AND daysinhospital >= 0 AND value IS NOT NULL
) USING (feature)
GROUP BY feature
