WITH labels AS (SELECT memberid, claim_year, ln(1 + days::DOUBLE) AS label FROM ${known_outcomes}),
history AS (FROM labels WHERE claim_year = 'Y1'),
test AS (
    SELECT label,
           (SELECT coalesce(avg(label), 0) FROM history) AS overall,
           (SELECT avg(label) FROM history WHERE history.memberid = labels.memberid) AS own
    FROM labels
    WHERE claim_year = 'Y2'
)
SELECT 'zero' AS predictor, count(*) AS test_rows, sqrt(avg(label ** 2)) AS rmse FROM test
UNION ALL SELECT 'mean', count(*), sqrt(avg((label - overall) ** 2)) FROM test
UNION ALL
SELECT 'previous_year', count(*), sqrt(avg((label - coalesce(own, overall)) ** 2)) FROM test
