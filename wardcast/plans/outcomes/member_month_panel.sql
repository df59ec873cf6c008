WITH events (memberid, claim_year, dsfs, claim, drug, lab) AS (
    SELECT memberid, claim_year, dsfs, 1, 0, 0 FROM claims
    UNION ALL SELECT memberid, claim_year, dsfs, 0, count_value, 0 FROM ${decoded_drug_counts}
    UNION ALL SELECT memberid, claim_year, dsfs, 0, 0, count_value FROM ${decoded_lab_counts}
),
dated AS (
    SELECT events.*, list_position(month_labels, dsfs) AS event_month
    FROM events, ${label_lists}
    WHERE memberid IS NOT NULL AND claim_year IS NOT NULL AND list_contains(month_labels, dsfs)
)
SELECT memberid, claim_year, m::INTEGER AS month_no,
       sum(if(event_month = m, claim, 0))::BIGINT AS claim_count,
       sum(if(event_month = m, coalesce(drug, 0), 0))::BIGINT AS drug_total,
       sum(if(event_month = m, coalesce(lab, 0), 0))::BIGINT AS lab_total,
       sum(if(event_month <= m, claim, 0))::BIGINT AS claims_to_date,
       sum(if(event_month BETWEEN m - 2 AND m, claim, 0))::BIGINT AS claims_last_3
FROM dated, generate_series(1, 12) AS calendar (m)
GROUP BY ALL
