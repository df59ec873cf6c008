WITH cells AS (SELECT feature, trainset, round(value, 6) AS value FROM ${feature_values}),
ranked AS (
    SELECT DISTINCT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS so_far,
           count(*) OVER (PARTITION BY feature) AS n
    FROM cells
    WHERE trainset = 1 AND value IS NOT NULL
),
cuts AS (
    SELECT feature, list(cut) AS cuts
    FROM (
        SELECT feature, k, min(value) AS cut
        FROM ranked, generate_series(1, 9) AS tenths (k)
        WHERE 10 * so_far >= k * n
        GROUP BY ALL
    )
    GROUP BY feature
),
bins AS (
    SELECT feature,
           if(value IS NULL, -1, len([c FOR c IN coalesce(cuts, []) IF c < value])) AS bin,
           sum(trainset) AS training, sum(1 - trainset) AS scoring
    FROM cells LEFT JOIN cuts USING (feature)
    GROUP BY ALL
),
shares AS (
    SELECT feature, bin,
           training / nullif(sum(training) OVER (PARTITION BY feature), 0) AS raw_p,
           scoring / nullif(sum(scoring) OVER (PARTITION BY feature), 0) AS raw_q,
           if(raw_p < 0.0001, 0.0001, raw_p) AS p,
           if(raw_q < 0.0001, 0.0001, raw_q) AS q
    FROM bins
)
SELECT feature, sum((q - p) * ln(q / p)) AS stability_index,
       sum(raw_p * (bin = -1)::INTEGER) AS training_null_share,
       sum(raw_q * (bin = -1)::INTEGER) AS scoring_null_share
FROM (SELECT unnest(names) AS feature FROM ${feature_names})
LEFT JOIN shares USING (feature)
GROUP BY feature
