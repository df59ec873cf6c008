WITH positions AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS i FROM ${feature_names}
),
pairs AS (
    SELECT a.name AS feature_a, b.name AS feature_b, a.i, b.i AS j
    FROM positions a JOIN positions b ON a.name < b.name
),
figures AS (
    SELECT i, j, count(*) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM (
        SELECT i, j, features[i] AS x, features[j] AS y
        FROM pairs, ${matrix_arrays}
        WHERE trainset = 1
    )
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY i, j
)
SELECT feature_a, feature_b, coalesce(n, 0) AS row_count, if(abs(r) < 1e-9, 0, r) AS correlation
FROM pairs
LEFT JOIN figures USING (i, j)
