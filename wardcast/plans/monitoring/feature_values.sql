-- One row per matrix row and feature.
SELECT year_mm, trainset, daysinhospital, unnest(names) AS feature, unnest(features) AS value
FROM ${matrix_arrays}, ${feature_names}
