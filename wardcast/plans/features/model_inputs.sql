SELECT memberid_mm, year_mm, ln(1 + daysinhospital::DOUBLE) AS label,
       [coalesce(value, -9999) FOR value IN features] AS features
FROM ${matrix_arrays}
WHERE trainset = 1 AND daysinhospital >= 0
